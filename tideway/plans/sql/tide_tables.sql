-- uses: tide_curves
SELECT request_id, t, v,
       CASE WHEN v > max(v) OVER earlier AND v >= max(v) OVER later THEN 'H'
            WHEN v < min(v) OVER earlier AND v <= min(v) OVER later THEN 'L' END AS ty
FROM (SELECT request_id, t, round(v, 3) AS v FROM tide_curves WHERE is_hilo)
JOIN valid_requests USING (request_id)
WINDOW earlier AS (PARTITION BY request_id ORDER BY t
                   RANGE BETWEEN INTERVAL 180 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
       later AS (PARTITION BY request_id ORDER BY t
                 RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 180 MINUTE FOLLOWING)
QUALIFY ty IS NOT NULL AND t BETWEEN begin_ts AND end_ts
