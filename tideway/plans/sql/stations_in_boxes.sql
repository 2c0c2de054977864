-- uses: station_catalog, latest_documents
SELECT box_id, station_id, lat, lon, doc ->> 'name' AS name, kind
FROM search_boxes
JOIN station_catalog
  ON lat > list_min(lat_coords) AND lat < list_max(lat_coords)
 AND lon > list_min(lon_coords) AND lon < list_max(lon_coords)
LEFT JOIN latest_documents USING (station_id)
WHERE len(lat_coords) = 2 AND len(lon_coords) = 2 AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY box_id, station_id ORDER BY area_id, pos) = 1
