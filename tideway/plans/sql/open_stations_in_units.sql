-- uses: document_entries, station_flood_levels
WITH asked AS (
    SELECT station_id, if(units = 'english', 'english', 'metric') AS units
    FROM metadata_responses
    WHERE response_id IN (SELECT max(response_id) FROM good_documents GROUP BY station_id)
), numbers AS (
    SELECT station_id, section, pos, field_name, entry ->> 'name' AS name,
           if(section = 'bins', 'meters', header.units) AS from_units, (entry ->> field_name)::DOUBLE AS sent
    FROM document_entries
    JOIN (VALUES ('datums', 'value'), ('harmonicConstituents', 'amplitude'), ('sensors', 'elevation'),
                 ('bins', 'depth'), ('bins', 'size')) AS wanted(section, field_name) USING (section)
    WHERE (section = 'datums' AND name IN ('HWI', 'LWI')) IS NOT TRUE
    UNION ALL
    SELECT station_id, 'floodlevels', NULL, threshold, NULL, units, value FROM station_flood_levels
    UNION ALL
    SELECT station_id, 'datums', NULL, key, NULL, doc ->> '$.datums.units', (doc ->> ('$.datums.' || key))::DOUBLE
    FROM latest_documents, unnest(['LAT', 'HAT']) AS keys(key)
    UNION ALL
    SELECT station_id, 'tidepredoffsets', NULL, key, NULL, 'meters', (doc ->> ('$.tidepredoffsets.' || key))::DOUBLE
    FROM latest_documents, unnest(['high_height', 'low_height']) AS keys(key)
    WHERE (doc ->> '$.tidepredoffsets.mode') = 'add'
)
SELECT station_id, section, pos, field_name, name, from_units, units,
       sent * CASE WHEN from_units IN ('feet', 'english') THEN 0.3048 WHEN from_units IS NOT NULL THEN 1 END
           / if(units = 'english', 0.3048, 1) AS value
FROM numbers JOIN asked USING (station_id)
WHERE sent IS NOT NULL
