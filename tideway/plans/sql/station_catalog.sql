-- uses: listed_stations
SELECT * FROM listed_stations WHERE response_id IN (SELECT max(response_id) FROM good_listings GROUP BY area_id)
