-- uses: keyed_blocks, covered_blocks
WITH put_off AS (
    SELECT call, block_begin, block_end, max(fetched_at + to_seconds(retry_after)) AS not_before
    FROM keyed_blocks JOIN series_responses USING (request_id, block_no, attempt)
    WHERE is_early AND status IN (429, 500, 502, 503, 504) AND retry_after > 0
    GROUP BY ALL
)
SELECT request_id, block_no, station_id, product, block_begin, block_end, not_before,
       CASE WHEN not_before IS NULL THEN (row_number() OVER in_order - 1) // 2048 END AS wave
FROM keyed_blocks
ANTI JOIN covered_blocks USING (request_id, block_no)
LEFT JOIN put_off USING (call, block_begin, block_end)
WINDOW in_order AS (PARTITION BY not_before ORDER BY station_id NULLS FIRST, product, block_begin, request_id, block_no)
