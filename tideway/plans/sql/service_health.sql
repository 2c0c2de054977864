WITH calls AS (
    SELECT 'series' AS endpoint, fetched_at, status, body, elapsed_ms FROM (SELECT DISTINCT * FROM series_responses)
    UNION ALL SELECT 'metadata', fetched_at, status, body, NULL FROM metadata_responses
    UNION ALL SELECT 'inventory', fetched_at, status, body, NULL FROM inventory_responses
    UNION ALL SELECT 'catalog', fetched_at, status, body, NULL FROM catalog_responses
)
SELECT endpoint, fetched_at::DATE AS call_date, count(*) AS n_calls,
       count(*) FILTER (status = 200) AS n_ok,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (status IS NULL) AS n_no_answer,
       1 - n_ok / n_calls AS failure_rate,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[ceil(0.95 * count(elapsed_ms))::BIGINT] AS p95_ms
FROM calls
GROUP BY endpoint, call_date
