-- uses: effective_requests, gauge_levels, station_clocks
SELECT request_id, t_gmt, local AS t, v
FROM (
    SELECT *, t AS t_gmt, (level - height) / if(units = 'english', 0.3048, 1) AS v,
           CASE WHEN time_zone = 'gmt' THEN t
                WHEN time_zone = 'lst_ldt' AND observe_dst THEN timezone(iana_name, timezone('UTC', t))
                ELSE t + standard_offset END AS local
    FROM effective_requests
    JOIN datum_heights USING (station_id, datum)
    JOIN station_clocks USING (station_id)
    JOIN gauge_levels USING (station_id)
    WHERE (product = 'water_level' AND minute(t) % 6 = 0) OR (product = 'hourly_height' AND minute(t) = 0)
)
WHERE local BETWEEN begin_ts AND end_ts
