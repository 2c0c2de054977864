-- uses: counted_readings
SELECT series.*, t, reading_id, v, s, f, q FROM counted_readings WHERE minute(t) = 0
