-- uses: common_fields
SELECT * EXCLUDE (kind, doc),
       doc ->> 'state' AS state,
       (doc ->> 'tidal')::BOOLEAN AS tidal,
       (doc ->> 'greatlakes')::BOOLEAN AS greatlakes,
       doc ->> 'shefcode' AS shef_code,
       doc ->> 'timezone' AS zone_code,
       (doc ->> 'timezonecorr')::INT AS timezone_corr,
       (doc ->> 'observedst')::BOOLEAN AS observe_dst,
       (doc ->> 'stormsurge')::BOOLEAN AS storm_surge,
       coalesce(json_array_length(doc, '$.datums.datums'), 0)::INT AS n_datums,
       coalesce(json_array_length(doc, '$.harmonicConstituents.HarmonicConstituents'), 0)::INT AS n_constituents,
       coalesce(json_array_length(doc, '$.sensors.sensors'), 0)::INT AS n_sensors,
       coalesce(json_array_length(doc, '$.benchmarks.benchmarks'), 0)::INT AS n_benchmarks,
       coalesce(json_array_length(doc, '$.nearby.stations'), 0)::INT AS n_nearby
FROM common_fields
WHERE kind = 'water_level'
