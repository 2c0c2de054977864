-- uses: counted_values
WITH turns AS (
    SELECT *, CASE WHEN v > max(v) OVER earlier AND v >= max(v) OVER later THEN 'H'
                   WHEN v < min(v) OVER earlier AND v <= min(v) OVER later THEN 'L' END AS turn
    FROM counted_values
    WHERE product IN ('water_level', 'hourly_height', 'one_minute_water_level', 'predictions')
    WINDOW earlier AS (PARTITION BY series ORDER BY t
                       RANGE BETWEEN INTERVAL 180 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
           later AS (PARTITION BY series ORDER BY t
                     RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 180 MINUTE FOLLOWING)
)
SELECT *, if(row_number() OVER (PARTITION BY series, t::DATE, turn ORDER BY if(turn = 'H', -v, v), t) = 1,
             turn || turn, turn) AS ty
FROM turns
WHERE turn IS NOT NULL
