-- uses: counted_values
WITH RECURSIVE passes AS (
    SELECT series, date_trunc('month', t)::DATE AS month_start, count(*) AS n_values, 0 AS n_rounds, list(v) AS kept
    FROM counted_values
    WHERE product IN ('air_temperature', 'water_temperature', 'air_pressure', 'conductivity', 'visibility',
                      'humidity', 'salinity')
    GROUP BY series, month_start
    UNION ALL
    SELECT series, month_start, n_values, n_rounds + 1, inside
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - centre) <= 3 * deviation + 1e-9] AS inside
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE len(inside) < len(kept)
)
SELECT series.*, month_start, n_values, n_rounds, len(kept) AS n_kept, list_avg(kept) AS mean_v,
       list_stddev_pop(kept) AS sd_v
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY series, month_start)
