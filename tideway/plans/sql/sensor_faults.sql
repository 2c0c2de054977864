-- uses: counted_values
WITH adjacent AS (
    SELECT *, if(lag(t) OVER w >= t - INTERVAL 12 MINUTE, lag(v) OVER w, NULL) AS v_before,
           if(lead(t) OVER w <= t + INTERVAL 12 MINUTE, lead(v) OVER w, NULL) AS v_after
    FROM counted_values
    WHERE product IN ('water_level', 'one_minute_water_level')
    WINDOW w AS (PARTITION BY series ORDER BY t)
), chains AS (
    SELECT *, count(*) FILTER (v IS DISTINCT FROM v_before) OVER (PARTITION BY series ORDER BY t) AS chain_no
    FROM adjacent
)
SELECT reading_id, station_id, t, v,
       CASE WHEN count(*) OVER (PARTITION BY series, chain_no) >= 6 THEN 'flat'
            WHEN round(abs(v - (v_before + v_after) / 2) * unit_m, 9) > 0.3 THEN 'spike' END AS fault
FROM chains
QUALIFY fault IS NOT NULL
