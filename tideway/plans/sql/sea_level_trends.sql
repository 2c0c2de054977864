-- uses: counted_values
WITH centred AS (
    SELECT series, t, x - avg(x) OVER season AS dx, y - avg(y) OVER season AS dy
    FROM (SELECT *, date_diff('minute', TIMESTAMP '2000-01-01', t) / 1440 / 365.25 AS x, v * unit_m * 1000 AS y
          FROM counted_values WHERE product = 'monthly_mean')
    WINDOW season AS (PARTITION BY series, month(t))
)
SELECT series.*, count(*) AS n_values, min(t) AS first_t, max(t) AS last_t, max(slope) AS trend_mm_per_year,
       sqrt(sum((dy - slope * dx) ^ 2) / (count(*) - count(DISTINCT month(t)) - 1) / sum(dx * dx)) AS std_error
FROM (SELECT *, sum(dx * dy) OVER (PARTITION BY series) / nullif(sum(dx * dx) OVER (PARTITION BY series), 0) AS slope
      FROM centred QUALIFY count(*) OVER (PARTITION BY series) >= 60)
GROUP BY ALL
