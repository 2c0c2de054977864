-- uses: effective_requests, gauge_levels, station_clocks
WITH turns AS (
    SELECT *, CASE WHEN level > max(level) OVER earlier AND level >= max(level) OVER later THEN 'H'
                   WHEN level < min(level) OVER earlier AND level <= min(level) OVER later THEN 'L' END AS turn
    FROM gauge_levels
    WINDOW earlier AS (PARTITION BY station_id ORDER BY t
                       RANGE BETWEEN INTERVAL 180 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
           later AS (PARTITION BY station_id ORDER BY t
                     RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 180 MINUTE FOLLOWING)
    QUALIFY turn IS NOT NULL
)
SELECT request_id, t AS t_gmt, local AS t, (level - height) / if(units = 'english', 0.3048, 1) AS v,
       if(row_number() OVER (PARTITION BY request_id, local::DATE, turn ORDER BY if(turn = 'H', -level, level), t_gmt) = 1,
          turn || turn, turn) AS ty
FROM (
    SELECT *, CASE WHEN time_zone = 'gmt' THEN t
                   WHEN time_zone = 'lst_ldt' AND observe_dst THEN timezone(iana_name, timezone('UTC', t))
                   ELSE t + standard_offset END AS local
    FROM effective_requests
    JOIN datum_heights USING (station_id, datum)
    JOIN station_clocks USING (station_id)
    JOIN turns USING (station_id)
    WHERE product = 'high_low'
)
QUALIFY local BETWEEN begin_ts AND end_ts
