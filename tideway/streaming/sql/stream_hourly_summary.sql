-- uses: counted_readings
SELECT series.*, date_trunc('hour', t) AS hour_start, count(*) AS n_readings, count(v) AS n_values,
       avg(v) AS mean_v, min(v) AS min_v, max(v) AS max_v
FROM counted_readings
GROUP BY ALL
