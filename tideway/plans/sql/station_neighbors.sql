-- uses: document_entries
SELECT station_id, pos, entry ->> 'id' AS neighbor_id, entry ->> 'name' AS name,
       entry ->> 'stationType' AS station_type, (entry ->> 'distance')::DOUBLE AS distance,
       (entry ->> 'lat')::DOUBLE AS lat, (entry ->> 'lng')::DOUBLE AS lon,
       neighbor_id IS NOT DISTINCT FROM station_id AS is_self
FROM document_entries
WHERE section = 'nearby'
