-- uses: effective_requests, datum_heights, station_constituents
WITH points AS (
    SELECT request_id, station_id, is_hilo, msl.height - zero.height AS mean_level,
           if(units = 'english', 0.3048, 1)::DOUBLE AS unit_m,
           unnest(generate_series(begin_ts - margin, end_ts + margin, to_minutes(step))) AS t
    FROM (
        SELECT *, interval_code IS NOT DISTINCT FROM 'hilo' AS is_hilo, to_minutes(if(is_hilo, 180, 0)) AS margin,
               if(interval_code = 'h', 60, coalesce(try_cast(interval_code AS INT), 6)) AS step
        FROM effective_requests
        WHERE product = 'predictions'
    )
    JOIN datum_heights AS zero USING (station_id, datum)
    JOIN (SELECT station_id, height FROM datum_heights WHERE datum = 'MSL') AS msl USING (station_id)
)
SELECT request_id, is_hilo, t,
       (mean_level + sum(node_factor * amplitude * if(units IN ('feet', 'english'), 0.3048, 1) * cos(radians(
           speed * date_diff('minute', date_trunc('year', t), t) / 60 + v0u - phase_gmt)))) / unit_m AS v
FROM points
JOIN station_constituents USING (station_id)
JOIN tide_arguments ON constituent = name AND tide_year = year(t)
GROUP BY request_id, is_hilo, t, mean_level, unit_m
HAVING v IS NOT NULL
