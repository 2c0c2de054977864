-- uses: effective_requests
WITH reached AS (
    SELECT *, max(end_ts) OVER (PARTITION BY arguments ORDER BY begin_ts, request_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM (SELECT *, struct_pack(station_id, product, datum, bin_num, interval_code, units, time_zone) AS arguments
          FROM effective_requests)
), numbered AS (
    SELECT *, count(*) FILTER (begin_ts > reach) OVER (PARTITION BY arguments ORDER BY begin_ts, request_id) AS period_no
    FROM reached
), periods AS (
    SELECT min(request_id) AS first_request_id, station_id, product, datum, bin_num, interval_code, units, time_zone,
           min(begin_ts) AS begin_ts, max(end_ts) AS end_ts, count(*) AS n_requests,
           sum(n_blocks)::BIGINT AS blocks_before,
           date_diff('minute', min(begin_ts), max(end_ts)) // 1440 AS span, block_days, period_no
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (span, block_days, period_no), if(span <= block_days, 1, span // block_days + 1) AS blocks_after
FROM periods
