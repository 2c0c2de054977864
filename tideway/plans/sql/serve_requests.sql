-- uses: serve_from_archive, serve_high_low, serve_predictions, serve_means, serve_measurements
WITH first_datums AS (
    SELECT station_id, name, value, if(units IN ('feet', 'english'), 0.3048, 1)::DOUBLE AS unit_m FROM station_datums
    WHERE name IS NOT NULL
    QUALIFY pos = min(pos) OVER (PARTITION BY station_id, name) AND value IS NOT NULL
), answers AS (
    SELECT * FROM serve_from_archive
    UNION ALL BY NAME
    SELECT request_id, t_gmt, local AS t, v FROM requested_levels
    WHERE product = 'one_minute_water_level' AND local BETWEEN begin_ts AND end_ts
    UNION ALL BY NAME SELECT *, ty AS label FROM serve_high_low
    UNION ALL BY NAME SELECT *, ty AS label FROM serve_predictions
    UNION ALL BY NAME SELECT * FROM serve_means
    UNION ALL BY NAME SELECT *, event AS label FROM serve_measurements
    UNION ALL BY NAME
    SELECT request_id, name AS label,
           if(name IN ('HWI', 'LWI'), value, value * unit_m / if(units = 'english', 0.3048, 1)) AS v
    FROM effective_requests JOIN first_datums USING (station_id)
    WHERE product = 'datums'
)
SELECT request_id, t_gmt, t, label, station_id, product, v, s, d, g, f, n_values
FROM answers JOIN data_requests USING (request_id)
