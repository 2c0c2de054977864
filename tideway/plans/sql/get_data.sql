-- uses: fetched_fields, winning_records
SELECT request_id, t, field_name, station_id, f.product, block_no, pos,
       if(is_numeric, number, NULL) AS num_value,
       if(is_numeric, NULL, sent) AS text_value
FROM (
    SELECT *, bool_and(sent IS NULL OR number IS NOT NULL) OVER (PARTITION BY request_id, field_name) AS is_numeric
    FROM fetched_fields
) AS f
SEMI JOIN winning_records USING (request_id, block_no, pos)
JOIN data_requests USING (request_id)
