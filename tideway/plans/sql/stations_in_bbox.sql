-- uses: station_catalog
SELECT area_id, pos, station_id, lat, lon
FROM station_catalog
WHERE lat > 25 AND lat < 49 AND lon > -125 AND lon < -67
