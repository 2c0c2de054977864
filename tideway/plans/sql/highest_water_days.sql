-- uses: gauge_levels
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY level DESC, t))::INT AS place,
       t AS peak_t, level AS peak_level, level - height AS above_mhhw
FROM (FROM gauge_levels QUALIFY row_number() OVER (PARTITION BY station_id, t::DATE ORDER BY level DESC, t) = 1)
LEFT JOIN (FROM datum_heights WHERE datum = 'MHHW') USING (station_id)
QUALIFY place <= 10
