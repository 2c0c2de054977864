-- uses: keyed_blocks, covered_blocks, fetched_records
WITH kept AS (
    SELECT call, r.* FROM fetched_records AS r JOIN keyed_blocks USING (request_id, block_no)
    WHERE is_early AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call, t ORDER BY request_id, block_no, pos) = 1
), offered AS (
    SELECT b.request_id, t, 'stored' AS origin, k.request_id AS source_request_id, -1 AS block_no, pos, fields, numbers
    FROM covered_blocks AS b JOIN kept AS k ON k.call = b.call AND t BETWEEN b.block_begin AND b.block_end
    UNION ALL
    SELECT request_id, t, 'fetched', request_id, block_no, pos, fields, numbers
    FROM fetched_records ANTI JOIN covered_blocks USING (request_id, block_no)
    WHERE t IS NOT NULL
)
SELECT request_id, t, origin, source_request_id,
       numbers['v'] AS v, nullif(fields['f'], '') AS f, nullif(fields['q'], '') AS q
FROM offered
QUALIFY row_number() OVER (PARTITION BY request_id, t ORDER BY block_no, pos) = 1
