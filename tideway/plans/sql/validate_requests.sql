-- uses: parse_request_dates, known_datums
SELECT request_id, error_code IS NULL AS is_valid, error_code
FROM (
    SELECT request_id,
           CASE WHEN station_id IS NULL THEN 'missing_station'
                WHEN block_days IS NULL THEN 'invalid_product'
                WHEN needs_datum AND datum IS NULL THEN 'missing_datum'
                WHEN needs_datum AND upper(datum) NOT IN (FROM known_datums) THEN 'invalid_datum'
                WHEN interval_forbidden AND interval_code IS NOT NULL THEN 'interval_forbidden'
                WHEN NOT list_contains(allowed_intervals, interval_code) THEN 'invalid_interval'
                WHEN needs_bin AND bin_num IS NULL THEN 'missing_bin'
                WHEN units NOT IN ('metric', 'english') THEN 'invalid_units'
                WHEN time_zone NOT IN ('gmt', 'lst', 'lst_ldt') THEN 'invalid_time_zone'
                WHEN bad_bound IS NOT NULL THEN 'invalid_date'
                WHEN end_ts < begin_ts THEN 'reversed_range' END AS error_code
    FROM data_requests
    JOIN parse_request_dates USING (request_id)
    LEFT JOIN product_rules USING (product)
)
