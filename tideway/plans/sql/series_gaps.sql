-- uses: counted_values
WITH steps AS (
    SELECT series, lag(t) OVER (PARTITION BY series ORDER BY t) AS gap_begin, t AS gap_end,
           date_diff('minute', gap_begin, gap_end) AS gap_minutes
    FROM counted_values
    QUALIFY gap_begin IS NOT NULL
), usual AS (
    SELECT series, gap_minutes AS step_minutes
    FROM steps
    GROUP BY series, gap_minutes
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY count(*) DESC, gap_minutes) = 1
)
SELECT unnest(series), gap_begin, gap_end, gap_minutes, step_minutes, (gap_minutes - 1) // step_minutes AS n_missing
FROM steps
JOIN usual USING (series)
WHERE gap_minutes > step_minutes
