-- uses: counted_values
WITH pairs AS (
    SELECT series, v, forecast, forecast - v AS error, avg(forecast - v) OVER (PARTITION BY series) AS mean_error
    FROM counted_values
    JOIN (SELECT station_id, units, t, arg_min(v, reading_id) AS forecast
          FROM counted_values WHERE product = 'ofs_water_level' GROUP BY ALL) USING (station_id, units, t)
    WHERE product = 'water_level'
)
SELECT series.*, count(*) AS n_pairs, avg(error) AS mean_offset, stddev_pop(error) AS centered_rmse,
       max(abs(error - mean_error)) AS worst_error,
       if(count(DISTINCT v) > 1 AND count(DISTINCT forecast) > 1, corr(v, forecast), NULL) AS correlation
FROM pairs
GROUP BY ALL
HAVING count(*) >= 12
