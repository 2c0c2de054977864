-- uses: block_answers
WITH retried AS (
    SELECT *, lag(block_no) OVER (PARTITION BY request_id ORDER BY block_no) IS DISTINCT FROM block_no - 1 AS opens
    FROM block_answers
    WHERE outcome IN ('transport_error', 'malformed') OR status IN (429, 500, 502, 503, 504)
), stretches AS (
    SELECT request_id, first_block, count(*)::INT AS n_blocks, min(block_begin) AS since, max(block_end) AS till
    FROM (SELECT *, max(block_no) FILTER (opens) OVER (PARTITION BY request_id ORDER BY block_no) AS first_block
          FROM retried)
    GROUP BY ALL
)
SELECT request_id, first_block, n_blocks, station_id,
       strftime(since, '%Y%m%d %H:%M') AS begin_date, strftime(till, '%Y%m%d %H:%M') AS end_date,
       product, datum, bin_num, interval_code, units, time_zone
FROM stretches
JOIN data_requests USING (request_id)
