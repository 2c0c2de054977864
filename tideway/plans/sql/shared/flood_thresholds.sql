-- uses: station_flood_levels
SELECT station_id, threshold, round(coalesce(value_m, value), 7) AS height
FROM station_flood_levels
WHERE threshold IN ('nos_minor', 'nos_moderate', 'nos_major')
