-- uses: counted_readings
SELECT * FROM counted_readings WHERE v IS NOT NULL
