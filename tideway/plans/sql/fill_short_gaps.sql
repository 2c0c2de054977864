-- uses: counted_values
WITH levels AS (
    SELECT series, t, v, lead(v) OVER w AS next_v, date_diff('minute', t, lead(t) OVER w) AS gap
    FROM counted_values
    WHERE product = 'water_level'
    WINDOW w AS (PARTITION BY series ORDER BY t)
)
SELECT series.*, t, v, false AS filled FROM levels
UNION ALL
SELECT series.*, t + to_minutes(ahead), v + (next_v - v) * ahead / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS ahead FROM levels WHERE gap <= 30)
WHERE (minute(t) + ahead) % 6 = 0
