-- uses: block_answers
SELECT request_id,
       CASE WHEN error_code IS NOT NULL THEN 'invalid'
            WHEN n_failed = n_blocks THEN 'failed'
            WHEN n_records = 0 THEN 'empty'
            WHEN n_failed > 0 THEN 'partial'
            ELSE 'ok' END AS status,
       error_code, n_blocks, n_failed, n_records
FROM (
    SELECT request_id, error_code, count(block_no)::INT AS n_blocks,
           (count(*) FILTER (outcome <> 'ok'))::INT AS n_failed, coalesce(sum(n_records), 0)::BIGINT AS n_records
    FROM validate_requests
    LEFT JOIN block_answers USING (request_id)
    GROUP BY ALL
)
