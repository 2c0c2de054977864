-- uses: document_entries
SELECT station_id, pos, (entry ->> 'number')::INT AS number, entry ->> 'name' AS name,
       entry ->> 'description' AS description, (entry ->> 'amplitude')::DOUBLE AS amplitude,
       (entry ->> 'phase_GMT')::DOUBLE AS phase_gmt, (entry ->> 'phase_local')::DOUBLE AS phase_local,
       (entry ->> 'speed')::DOUBLE AS speed, header.units
FROM document_entries
WHERE section = 'harmonicConstituents'
