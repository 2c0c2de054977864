-- uses: deliveries, datum_heights
SELECT *, round(v * unit_m + height, 7) AS level
FROM deliveries
JOIN datum_heights USING (station_id, datum)
WHERE product IN ('water_level', 'hourly_height', 'one_minute_water_level') AND v IS NOT NULL
