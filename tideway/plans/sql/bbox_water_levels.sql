-- uses: effective_requests, winning_records, stations_in_bbox, latest_documents
SELECT request_id, t, station_id, doc ->> 'name' AS name, datum, units, time_zone,
       numbers['v'] AS v, numbers['s'] AS s, nullif(fields['f'], '') AS f, nullif(fields['q'], '') AS q
FROM winning_records
JOIN effective_requests USING (request_id, product)
JOIN latest_documents USING (station_id)
WHERE product = 'water_level' AND station_id IN (SELECT station_id FROM stations_in_bbox)
