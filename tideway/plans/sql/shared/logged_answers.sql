SELECT *,
       CASE WHEN json_valid(body) THEN body::JSON END AS payload,
       json_extract(payload, if(product = 'predictions', '$.predictions', '$.data')) AS records,
       CASE WHEN status IS NULL THEN 'transport_error'
            WHEN status <> 200 THEN 'http_error'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_contains(json_keys(payload), 'error') THEN 'api_error'
            WHEN json_type(records) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
            ELSE 'ok' END AS outcome,
       if(outcome = 'api_error', json_extract_string(payload, '$.error.message'), NULL) AS message,
       if(outcome = 'ok', json_array_length(records), NULL)::INT AS n_records
FROM (SELECT DISTINCT * FROM series_responses)
LEFT JOIN (SELECT request_id, product FROM data_requests) USING (request_id)
