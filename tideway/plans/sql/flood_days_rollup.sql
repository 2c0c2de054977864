-- uses: gauge_levels, flood_thresholds
WITH station_days AS (
    SELECT station_id, state, year(t)::INT AS obs_year, t::DATE AS obs_date, bool_or(level >= height) AS flooded
    FROM gauge_levels
    JOIN flood_thresholds USING (station_id)
    JOIN (SELECT station_id, coalesce(nullif(doc ->> 'state', ''), 'unknown') AS state FROM latest_documents)
        USING (station_id)
    WHERE threshold = 'nos_minor'
    GROUP BY ALL
)
SELECT obs_year, CASE grouping(state, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'state' ELSE 'all' END AS scope,
       state, station_id, count(DISTINCT station_id) AS n_stations, count(*) AS observed_days,
       count(*) FILTER (flooded) AS flood_days
FROM station_days
GROUP BY obs_year, ROLLUP (state, station_id)
