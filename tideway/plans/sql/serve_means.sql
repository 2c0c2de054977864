-- uses: requested_levels
WITH stored AS (
    SELECT station_id, product, date_trunc(if(product = 'daily_mean', 'day', 'month'), t)::TIMESTAMP AS start,
           arg_min(round(v * unit_m + height, 7), reading_id) AS level
    FROM deliveries JOIN datum_heights USING (station_id, datum)
    WHERE product IN ('daily_mean', 'monthly_mean') AND v IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT request_id, begin_ts, end_ts, start, (level - height) / if(units = 'english', 0.3048, 1) AS v,
           'stored' AS origin, NULL::BIGINT AS n_values
    FROM effective_requests JOIN datum_heights USING (station_id, datum) JOIN stored USING (station_id, product)
    UNION ALL
    SELECT request_id, begin_ts, end_ts, date_trunc(if(product = 'daily_mean', 'day', 'month'), local)::TIMESTAMP,
           avg(v), 'computed', count(*)
    FROM requested_levels WHERE product <> 'one_minute_water_level'
    GROUP BY ALL
)
SELECT request_id, start AS t, v, origin, n_values FROM means
WHERE start BETWEEN begin_ts AND end_ts
QUALIFY origin = max(origin) OVER (PARTITION BY request_id, start)
