-- uses: level_deliveries
SELECT station_id, t, reading_id, level, q IS NOT DISTINCT FROM 'v' AS verified
FROM level_deliveries
QUALIFY row_number() OVER (PARTITION BY station_id, t ORDER BY verified DESC, reading_id) = 1
