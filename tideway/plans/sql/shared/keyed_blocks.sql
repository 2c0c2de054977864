-- uses: effective_requests, block_answers
SELECT request_id, block_no, attempt, block_begin, block_end, outcome, submitted_at < '2024-11-10' AS is_early,
       station_id, r.product, datum, bin_num, interval_code, units, time_zone,
       row(station_id, r.product, datum, bin_num, interval_code, units, time_zone)::JSON::VARCHAR AS call
FROM block_answers JOIN effective_requests AS r USING (request_id)
