-- uses: level_deliveries, flood_thresholds
SELECT station_id, t::DATE AS alert_date, threshold, min(t) AS first_t, max(t) AS last_t, max(level) AS peak_level
FROM level_deliveries
JOIN flood_thresholds AS f USING (station_id)
WHERE level >= f.height
GROUP BY ALL
