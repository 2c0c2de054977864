-- uses: counted_values
WITH signed AS (
    SELECT *, sign(v) AS direction, lag(sign(v)) OVER (PARTITION BY series ORDER BY t) AS direction_before
    FROM counted_values
    WHERE product = 'currents_predictions'
), runs AS (
    SELECT *, count(*) FILTER (direction <> direction_before) OVER (PARTITION BY series ORDER BY t) AS run FROM signed
)
SELECT *, if(direction > 0, 'flood', 'ebb') AS event
FROM runs
WHERE direction <> 0
QUALIFY row_number() OVER (PARTITION BY series, run ORDER BY abs(v) DESC, t) = 1
UNION ALL
SELECT *, 'slack'
FROM runs
WHERE (direction = 0 AND direction_before IS DISTINCT FROM 0) OR direction * direction_before = -1
