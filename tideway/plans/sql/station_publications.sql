-- uses: document_entries
SELECT station_id, section, pos, entry ->> 'name' AS name,
       entry ->> if(section = 'products', 'value', 'text') AS content
FROM document_entries
WHERE section IN ('products', 'notices', 'disclaimers')
