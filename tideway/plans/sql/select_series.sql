-- uses: valid_requests, counted_readings
SELECT request_id, reading_id, c.datum, c.units, t, v
FROM valid_requests AS r
JOIN counted_readings AS c USING (station_id, product)
WHERE t BETWEEN begin_ts AND end_ts AND (NOT needs_bin OR r.bin_num = c.bin_num)
