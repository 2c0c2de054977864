-- uses: counted_readings
SELECT series.*, t::DATE AS obs_date, count(*) AS n_readings, count(v) AS n_values, avg(v) AS mean_v
FROM counted_readings
GROUP BY ALL
