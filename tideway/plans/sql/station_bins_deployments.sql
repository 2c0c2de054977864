-- uses: document_entries
SELECT station_id, section, pos, field_name, entry ->> field_name AS field_value
FROM (SELECT *, unnest(json_keys(entry)) AS field_name FROM document_entries WHERE section IN ('bins', 'deployments'))
