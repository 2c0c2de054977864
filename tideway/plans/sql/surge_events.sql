-- uses: predicted_levels
WITH raised AS (
    SELECT *, lag(t) OVER (PARTITION BY series ORDER BY t) < t - INTERVAL 60 MINUTE AS opens
    FROM (SELECT series, t, round((v - predicted) * unit_m, 7) AS residual FROM predicted_levels)
    WHERE residual >= 0.3
)
SELECT unnest(series), min(t) AS begin_t, max(t) AS end_t, count(*) AS n_pairs, avg(residual) AS mean_residual,
       max(residual) AS peak_residual, first(t ORDER BY residual DESC, t) AS peak_t
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series ORDER BY t) AS event_no FROM raised)
GROUP BY series, event_no
HAVING end_t >= begin_t + INTERVAL 180 MINUTE
