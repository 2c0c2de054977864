-- uses: counted_readings
SELECT reading_id, station_id, c.product, t, units AS from_units,
       coalesce((v - fv.shift) / fv.factor, v) AS v,
       coalesce((s - fs.shift) / fs.factor, s) AS s,
       coalesce((g - fg.shift) / fg.factor, g) AS g,
       d
FROM counted_readings AS c
LEFT JOIN unit_factors AS fv ON fv.product = if(units = 'english', c.product, NULL) AND fv.field_name = 'v'
LEFT JOIN unit_factors AS fs ON fs.product = if(units = 'english', c.product, NULL) AND fs.field_name = 's'
LEFT JOIN unit_factors AS fg ON fg.product = if(units = 'english', c.product, NULL) AND fg.field_name = 'g'
