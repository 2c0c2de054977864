-- uses: counted_readings
SELECT series.*, t, reading_id, v, s, d, g, f, q, loaded_at FROM counted_readings
