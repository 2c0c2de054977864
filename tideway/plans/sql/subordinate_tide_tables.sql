-- uses: tide_offset_stations, turning_points
WITH sources AS (
    SELECT o.station_id, reading_id, datum, units, t, v, unit_m, turn, offset_mode,
           if(turn = 'H', high_minutes, low_minutes) AS delay, if(turn = 'H', high_height, low_height) AS height
    FROM tide_offset_stations AS o
    JOIN turning_points AS p ON p.station_id = reference_id AND product = 'predictions'
)
SELECT station_id, reading_id, datum, units, t + to_minutes(delay) AS t,
       if(offset_mode = 'ratio', v * height, v + height / unit_m) AS v, turn AS ty
FROM sources
WHERE offset_mode IN ('ratio', 'add') AND delay IS NOT NULL AND height IS NOT NULL
