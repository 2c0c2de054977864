-- uses: good_documents
SELECT station_id, doc,
       CASE WHEN json_exists(doc, '$.datums') THEN 'water_level'
            WHEN json_exists(doc, '$.tidepredoffsets') THEN 'tide_offset'
            WHEN json_exists(doc, '$.bins') THEN 'currents'
            WHEN json_exists(doc, '$.currbin') THEN 'predicted_currents'
            ELSE 'unknown' END AS kind
FROM good_documents
QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id)
