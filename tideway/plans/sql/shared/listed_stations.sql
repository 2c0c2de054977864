-- uses: good_listings
SELECT area_id, pos, entry ->> 'id' AS station_id, entry ->> 'name' AS name, entry ->> 'state' AS state,
       (entry ->> 'lat')::DOUBLE AS lat, (entry ->> 'lng')::DOUBLE AS lon, response_id
FROM (SELECT *, unnest(range(len(entries)))::INT AS pos, unnest(entries) AS entry FROM good_listings)
