-- uses: gauge_levels, stations_in_boxes
SELECT box_id, obs_date, count(*) AS n_stations, avg(daily_mean) AS mean_anomaly, max(daily_max) AS max_anomaly
FROM (
    SELECT station_id, t::DATE AS obs_date, avg(level - height) AS daily_mean, max(level - height) AS daily_max
    FROM gauge_levels
    JOIN datum_heights USING (station_id)
    WHERE datum = 'MSL'
    GROUP BY ALL
)
JOIN stations_in_boxes USING (station_id)
JOIN search_boxes USING (box_id)
WHERE (first_date IS NULL OR obs_date >= first_date) AND (last_date IS NULL OR obs_date <= last_date)
GROUP BY ALL
