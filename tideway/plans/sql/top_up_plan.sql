-- uses: deliveries, known_datums
WITH times AS (
    SELECT series, block_days, t, count(v) > 0 AS has_value, count(*) FILTER (q = 'v') = 0 AS waits
    FROM deliveries JOIN product_rules USING (product)
    WHERE t <= '2025-01-01' AND units IN ('metric', 'english')
      AND (NOT needs_datum OR datum IN (FROM known_datums)) AND (NOT needs_bin OR bin_num IS NOT NULL)
    GROUP BY ALL
), steps AS (
    SELECT *, (lag(waits) OVER in_order AND t <= lag(t) OVER in_order + to_days(block_days)) IS NOT TRUE AS opens
    FROM times
    WHERE series.product = 'water_level'
    WINDOW in_order AS (PARTITION BY series ORDER BY t)
), periods AS (
    SELECT series, block_days, 'tail' AS reason, coalesce(max(t) FILTER (has_value), min(t)) AS begin_ts,
           TIMESTAMP '2025-01-01' AS end_ts
    FROM times GROUP BY series, block_days HAVING begin_ts < end_ts
    UNION ALL
    SELECT series, block_days, 'unverified', min(t), max(t)
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series ORDER BY t) AS run FROM steps WHERE waits)
    GROUP BY series, block_days, run
)
SELECT series.*, reason, strftime(begin_ts, '%Y%m%d %H:%M') AS begin_date, strftime(end_ts, '%Y%m%d %H:%M') AS end_date,
       'gmt' AS time_zone, if(whole_days <= block_days, 1, whole_days // block_days + 1)::INT AS n_blocks
FROM (SELECT *, date_diff('minute', begin_ts, end_ts) // 1440 AS whole_days FROM periods)
