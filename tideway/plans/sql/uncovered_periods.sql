-- uses: keyed_blocks, covered_blocks
WITH periods AS (
    SELECT * FROM keyed_blocks WHERE is_early AND outcome = 'ok' AND block_begin < block_end
), wanted AS (
    SELECT * FROM keyed_blocks ANTI JOIN covered_blocks USING (request_id, block_no)
), starts AS (
    SELECT request_id, block_no, block_begin AS gap_begin FROM wanted
    UNION
    SELECT b.request_id, b.block_no, p.block_end FROM wanted AS b JOIN periods AS p USING (call)
    WHERE b.block_begin < p.block_end AND p.block_end < b.block_end
), gaps AS (
    SELECT *, least(block_end, (SELECT min(p.block_begin) FROM periods AS p
                                WHERE p.call = b.call AND p.block_begin > gap_begin)) AS gap_end
    FROM wanted AS b JOIN starts USING (request_id, block_no)
    WHERE NOT EXISTS (FROM periods AS p WHERE p.call = b.call AND p.block_begin <= gap_begin AND gap_begin < p.block_end)
)
SELECT request_id, block_no, station_id, product, gap_begin, gap_end,
       datediff('minute', gap_begin, gap_end) AS gap_minutes, datediff('minute', block_begin, block_end) AS block_minutes
FROM gaps
