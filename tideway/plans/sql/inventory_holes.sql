-- uses: inventory_segments
WITH periods AS (
    SELECT * FROM inventory_segments WHERE first_ts <= last_ts
)
SELECT station_id, label, max(earlier.last_ts) AS hole_begin, later.first_ts AS hole_end,
       date_diff('minute', hole_begin, hole_end) AS hole_minutes
FROM periods AS later
JOIN periods AS earlier USING (station_id, label)
WHERE earlier.first_ts < later.first_ts
GROUP BY station_id, label, later.first_ts
HAVING hole_begin < hole_end
