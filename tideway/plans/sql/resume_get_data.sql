-- uses: block_answers, winning_records
SELECT request_id, blocks_reused, n_blocks - blocks_reused AS blocks_fetched, blocks_missing,
       count(t) AS n_rows, min(t) AS first_t, max(t) AS last_t
FROM (
    SELECT request_id, n_blocks,
           (count(*) FILTER (outcome = 'ok' AND fetched_at < TIMESTAMP '2024-11-10'))::INT AS blocks_reused,
           (count(*) FILTER (outcome <> 'ok'))::INT AS blocks_missing
    FROM block_answers
    GROUP BY ALL
)
LEFT JOIN winning_records USING (request_id)
GROUP BY ALL
