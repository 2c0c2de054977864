-- uses: counted_readings, station_clocks
SELECT reading_id, c.station_id, t AS t_gmt, t + standard_offset AS t_lst,
       if(observe_dst, timezone(iana_name, timezone('UTC', t)), t_lst) AS t_lst_ldt,
       v,
       CASE WHEN k.station_id IS NULL THEN 'no_document'
            WHEN t_lst IS NULL THEN 'no_offset'
            WHEN t_lst_ldt IS NULL THEN 'unknown_zone' END AS error_code
FROM counted_readings AS c
LEFT JOIN station_clocks AS k ON k.station_id = c.station_id
