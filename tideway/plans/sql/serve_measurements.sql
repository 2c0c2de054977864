-- uses: effective_requests, station_clocks
WITH predicted AS (
    SELECT *, sign(v) AS direction, lag(sign(v)) OVER (PARTITION BY station_id, bin_num ORDER BY t) AS direction_before,
           abs(if(units = 'english', coalesce((v - shift) / factor, v), v)) AS strength
    FROM (
        SELECT * FROM readings WHERE product = 'currents_predictions'
        QUALIFY row_number() OVER (PARTITION BY station_id, bin_num, t ORDER BY reading_id) = 1 AND v IS NOT NULL
    )
    LEFT JOIN (SELECT * FROM unit_factors WHERE field_name = 'v') USING (product)
), runs AS (
    SELECT * EXCLUDE (s, d, g, f),
           count(*) FILTER (direction <> direction_before) OVER (PARTITION BY station_id, bin_num ORDER BY t) AS run
    FROM predicted
), sources AS (
    SELECT * FROM readings
    UNION ALL BY NAME
    SELECT *, if(direction > 0, 'flood', 'ebb') AS event FROM runs WHERE direction <> 0
    QUALIFY row_number() OVER (PARTITION BY station_id, bin_num, run ORDER BY strength DESC, t) = 1
    UNION ALL BY NAME
    SELECT *, 'slack' AS event FROM runs
    WHERE (direction = 0 AND direction_before IS DISTINCT FROM 0) OR direction * direction_before = -1
), chosen AS (
    SELECT request_id, product, t AS t_gmt, v, s, d, g, f, event, r.units AS wanted_units, c.units AS stored_units,
           CASE WHEN time_zone = 'gmt' THEN t
                WHEN time_zone = 'lst_ldt' AND observe_dst THEN timezone(iana_name, timezone('UTC', t))
                ELSE t + standard_offset END AS local,
           CASE WHEN interval_code IS NULL OR event IS NOT NULL THEN 1
                WHEN interval_code = 'h' THEN 60
                WHEN regexp_full_match(interval_code, '0*[1-9]\d*') THEN interval_code::DOUBLE END AS step
    FROM effective_requests AS r
    JOIN sources AS c USING (station_id, product)
    LEFT JOIN station_clocks USING (station_id)
    WHERE NOT needs_datum AND (NOT needs_bin OR r.bin_num = c.bin_num)
      AND (event IS NOT NULL) = (interval_code IS NOT DISTINCT FROM 'max_slack')
      AND (hour(t) * 60 + minute(t)) % step = 0 AND local BETWEEN begin_ts AND end_ts
    QUALIFY row_number() OVER (PARTITION BY request_id, t, event ORDER BY reading_id) = 1
), converted AS (
    SELECT *, [coalesce(CASE WHEN stored_units = 'metric' AND wanted_units = 'english'
                             THEN field.value * rules[field.key].factor + rules[field.key].shift
                             WHEN stored_units = 'english' AND wanted_units = 'metric'
                             THEN (field.value - rules[field.key].shift) / rules[field.key].factor END, field.value)
               FOR field IN map_entries(MAP {'v': v, 's': s, 'g': g})] AS measures
    FROM chosen
    LEFT JOIN (SELECT product, map(list(field_name), list(struct_pack(factor, shift))) AS rules
               FROM unit_factors GROUP BY product) USING (product)
)
SELECT request_id, t_gmt, local AS t, measures[1] AS v, measures[2] AS s, d, measures[3] AS g, f, event FROM converted
