-- uses: keyed_blocks
WITH periods AS (
    SELECT * FROM keyed_blocks WHERE is_early AND outcome = 'ok'
), dead_ends AS (
    SELECT call, block_end AS t FROM periods AS e
    WHERE NOT EXISTS (
        FROM periods AS p WHERE p.call = e.call AND p.block_begin <= e.block_end AND e.block_end < p.block_end)
)
SELECT * FROM keyed_blocks AS b
WHERE EXISTS (FROM periods AS p WHERE p.call = b.call AND b.block_begin BETWEEN p.block_begin AND p.block_end)
  AND NOT EXISTS (FROM dead_ends AS e WHERE e.call = b.call AND b.block_begin <= e.t AND e.t < b.block_end)
