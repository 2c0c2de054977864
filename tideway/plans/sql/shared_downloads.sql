-- uses: keyed_blocks, shared_calls, fetched_records
WITH blocks AS (
    SELECT b.*, is_leader FROM keyed_blocks AS b JOIN shared_calls USING (request_id, block_no)
), answered AS (
    SELECT * FROM blocks WHERE is_leader AND outcome = 'ok'
), dead_ends AS (
    SELECT call, block_end AS t FROM answered AS e
    WHERE NOT EXISTS (
        FROM answered AS a WHERE a.call = e.call AND a.block_begin <= e.block_end AND e.block_end < a.block_end)
), served AS (
    SELECT * FROM blocks AS b
    WHERE NOT is_leader
      AND EXISTS (FROM answered AS a WHERE a.call = b.call AND b.block_begin BETWEEN a.block_begin AND a.block_end)
      AND NOT EXISTS (FROM dead_ends AS e WHERE e.call = b.call AND b.block_begin <= e.t AND e.t < b.block_end)
), kept AS (
    SELECT call, r.* FROM fetched_records AS r JOIN answered USING (request_id, block_no)
    WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call, t ORDER BY request_id, block_no, pos) = 1
), offered AS (
    SELECT b.request_id, t, 'stored' AS origin, k.request_id AS source_request_id, -1 AS block_no, pos, fields, numbers
    FROM served AS b JOIN kept AS k ON k.call = b.call AND t BETWEEN b.block_begin AND b.block_end
    UNION ALL
    SELECT request_id, t, 'fetched', request_id, block_no, pos, fields, numbers
    FROM fetched_records ANTI JOIN served USING (request_id, block_no)
    WHERE t IS NOT NULL
)
SELECT request_id, t, origin, source_request_id,
       numbers['v'] AS v, nullif(fields['f'], '') AS f, nullif(fields['q'], '') AS q
FROM offered
QUALIFY row_number() OVER (PARTITION BY request_id, t ORDER BY block_no, pos) = 1
