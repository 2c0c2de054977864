-- uses: good_documents
SELECT station_id, response_id, fetched_at, status,
       CASE WHEN doc IS NOT NULL THEN 'ok'
            WHEN status IS NULL THEN 'transport_error'
            WHEN status <> 200 THEN 'http_error'
            ELSE 'malformed' END AS outcome,
       doc ->> 'name' AS name,
       len(json_keys(doc))::INT AS n_keys,
       count(*) FILTER (doc IS NULL) OVER station AS n_failed,
       response_id < max(response_id) OVER station AS stale
FROM metadata_responses
LEFT JOIN good_documents USING (station_id, response_id, fetched_at)
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (station ORDER BY doc IS NULL, response_id DESC) = 1
