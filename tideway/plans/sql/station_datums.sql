-- uses: document_entries
SELECT station_id, pos, entry ->> 'name' AS name, entry ->> 'description' AS description,
       (entry ->> 'value')::DOUBLE AS value, header.units, header.epoch, header.accepted
FROM document_entries
WHERE section = 'datums'
