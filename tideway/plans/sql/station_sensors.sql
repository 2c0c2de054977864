-- uses: document_entries
SELECT station_id, pos, entry ->> 'sensorID' AS sensor_id, entry ->> 'name' AS name,
       (entry ->> 'status')::INT AS status, entry ->> 'refdatum' AS ref_datum,
       (entry ->> 'elevation')::DOUBLE AS elevation, entry ->> 'message' AS message,
       (entry ->> 'dcp')::INT AS dcp, header.units
FROM document_entries
WHERE section = 'sensors'
