-- uses: common_fields
SELECT * EXCLUDE (kind, doc),
       doc ->> 'state' AS state,
       doc ->> 'reference_id' AS reference_id,
       doc ->> 'type' AS station_type,
       (doc ->> 'timemeridian')::INT AS time_meridian,
       (doc ->> 'timezonecorr')::INT AS timezone_corr,
       doc ->> '$.tidepredoffsets.mode' AS offset_mode,
       (doc ->> '$.tidepredoffsets.high_minutes')::INT AS high_minutes,
       (doc ->> '$.tidepredoffsets.low_minutes')::INT AS low_minutes,
       (doc ->> '$.tidepredoffsets.high_height')::DOUBLE AS high_height,
       (doc ->> '$.tidepredoffsets.low_height')::DOUBLE AS low_height
FROM common_fields
WHERE kind = 'tide_offset'
