-- uses: effective_requests, datum_heights, station_constituents, station_clocks
WITH grid AS (
    SELECT *, unnest(generate_series(begin_ts - margin, end_ts + margin, to_minutes(step))) AS t
    FROM (
        SELECT *, interval_code IS NOT DISTINCT FROM 'hilo' AS is_hilo, to_minutes(if(is_hilo, 360, 0)) AS margin,
               if(interval_code = 'h', 60, coalesce(try_cast(interval_code AS INT), 6)) AS step,
               coalesce(time_zone = 'lst_ldt' AND observe_dst, false) AS in_region
        FROM effective_requests JOIN station_clocks USING (station_id)
        WHERE product = 'predictions'
    )
), points AS (
    SELECT *, unnest(if(in_region,
        list_distinct([t - (timezone(iana_name, timezone('UTC', near)) - near)
                       FOR near IN [t - INTERVAL 2 DAY, t + INTERVAL 2 DAY]]),
        [if(time_zone = 'gmt', t, t - standard_offset)])) AS t_gmt
    FROM grid
), curves AS (
    SELECT request_id, is_hilo, t BETWEEN begin_ts AND end_ts AS in_period, t_gmt, t,
           (any_value(msl.height - zero.height) + sum(
               node_factor * amplitude * if(c.units IN ('feet', 'english'), 0.3048, 1) * cos(radians(
                   speed * date_diff('minute', date_trunc('year', t_gmt), t_gmt) / 60 + v0u - phase_gmt))
           )) / any_value(if(points.units = 'english', 0.3048, 1)::DOUBLE) AS v
    FROM points
    JOIN datum_heights AS zero USING (station_id, datum)
    JOIN (SELECT station_id, height FROM datum_heights WHERE datum = 'MSL') AS msl USING (station_id)
    JOIN station_constituents AS c USING (station_id)
    JOIN tide_arguments ON constituent = name AND tide_year = year(t_gmt)
    WHERE NOT in_region OR timezone(iana_name, timezone('UTC', t_gmt)) = t
    GROUP BY ALL
    HAVING v IS NOT NULL
)
SELECT request_id, t_gmt, t, v, NULL::VARCHAR AS ty FROM curves WHERE NOT is_hilo
UNION ALL
SELECT request_id, t_gmt, t, v,
       CASE WHEN v > max(v) OVER earlier AND v >= max(v) OVER later THEN 'H'
            WHEN v < min(v) OVER earlier AND v <= min(v) OVER later THEN 'L' END AS ty
FROM (SELECT * REPLACE (round(v, 3) AS v) FROM curves WHERE is_hilo)
WINDOW earlier AS (PARTITION BY request_id ORDER BY t_gmt
                   RANGE BETWEEN INTERVAL 180 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
       later AS (PARTITION BY request_id ORDER BY t_gmt
                 RANGE BETWEEN INTERVAL 1 MINUTE FOLLOWING AND INTERVAL 180 MINUTE FOLLOWING)
QUALIFY ty IS NOT NULL AND in_period
