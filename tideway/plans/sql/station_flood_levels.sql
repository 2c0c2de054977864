-- uses: latest_documents
SELECT *, CASE WHEN units = 'feet' THEN value * 0.3048 WHEN units IS NOT NULL THEN value END AS value_m
FROM (
    SELECT station_id, threshold, json_extract_string(doc, '$.floodlevels.' || threshold)::DOUBLE AS value,
           doc ->> '$.datums.units' AS units
    FROM latest_documents,
         unnest(['nos_minor', 'nos_moderate', 'nos_major', 'nws_minor', 'nws_moderate', 'nws_major', 'action'])
             AS thresholds(threshold)
)
WHERE value IS NOT NULL
