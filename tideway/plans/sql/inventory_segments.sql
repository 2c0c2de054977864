-- uses: inventory_parameters
SELECT station_id, pos, label,
       try_strptime(regexp_extract(first_text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d$'), '%Y-%m-%d %H:%M') AS first_ts,
       try_strptime(regexp_extract(last_text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d$'), '%Y-%m-%d %H:%M') AS last_ts
FROM inventory_parameters
