-- uses: validate_requests
SELECT *,
       date_diff('minute', begin_ts, end_ts) // 1440 AS whole_days,
       if(whole_days <= block_days, 1, whole_days // block_days + 1)::INT AS n_blocks
FROM data_requests
JOIN parse_request_dates USING (request_id)
JOIN product_rules USING (product)
WHERE request_id IN (SELECT request_id FROM validate_requests WHERE is_valid)
