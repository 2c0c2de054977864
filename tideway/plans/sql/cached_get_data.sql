-- uses: serve_requests, split_ranges, fetched_records
WITH steps AS (
    SELECT request_id, CASE WHEN product = 'monthly_mean' THEN 31 * 1440
                            WHEN product IN ('daily_mean', 'high_low') OR interval_code IN ('hilo', 'max_slack') THEN 1440
                            WHEN product = 'hourly_height' OR interval_code = 'h' THEN 60
                            WHEN product = 'one_minute_water_level' THEN 1
                            ELSE try_cast(coalesce(interval_code, '6') AS BIGINT) END AS step
    FROM valid_requests
), placed AS (
    SELECT a.*, block_no, block_begin, block_end, step,
           date_diff('minute', lag(t) OVER (PARTITION BY a.request_id, block_no ORDER BY t), t) AS hole
    FROM serve_requests AS a
    JOIN split_ranges AS b ON a.request_id = b.request_id AND t BETWEEN block_begin AND block_end
    JOIN steps ON steps.request_id = a.request_id
), cached AS (
    SELECT request_id, block_no FROM placed
    GROUP BY request_id, block_no, block_begin, block_end, step
    HAVING coalesce(max(hole), 0) <= step
       AND date_diff('minute', block_begin, min(t)) < step AND date_diff('minute', max(t), block_end) < step
), candidates AS (
    SELECT request_id, t, 'stored' AS origin, v, t_gmt FROM placed SEMI JOIN cached USING (request_id, block_no)
    UNION ALL BY NAME
    SELECT request_id, 'fetched' AS origin, numbers['v'] AS v, block_no, pos,
           coalesce(if(product = 'monthly_mean', try_strptime(fields['year'] || '-' || fields['month'], '%Y-%m'), NULL),
                    t) AS t
    FROM fetched_records ANTI JOIN cached USING (request_id, block_no)
)
SELECT request_id, t, station_id, product, origin, v
FROM candidates JOIN data_requests USING (request_id)
WHERE t IS NOT NULL AND product <> 'datums'
QUALIFY row_number() OVER (PARTITION BY request_id, t ORDER BY origin DESC, t_gmt, block_no, pos) = 1
