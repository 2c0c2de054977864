-- uses: stations_in_boxes, station_profile
WITH failed_calls AS (
    SELECT 'catalog' AS stage, NULL::BIGINT AS box_id, area_id, NULL::VARCHAR AS station_id, response_id, status,
           false AS is_fault, area_id IN (SELECT area_id FROM good_listings) AS used_older
    FROM (FROM catalog_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY area_id))
    WHERE response_id NOT IN (SELECT response_id FROM good_listings)
    UNION ALL
    SELECT 'metadata', box_id, NULL, station_id, response_id, status, false, kind IS NOT NULL
    FROM stations_in_boxes
    LEFT JOIN (FROM metadata_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id))
        USING (station_id)
    WHERE (response_id IN (SELECT response_id FROM good_documents)) IS NOT TRUE
    UNION ALL
    SELECT 'inventory', box_id, NULL, station_id, response_id, status,
           regexp_matches(body, '(?s)<soapenv:Fault.*</soapenv:Envelope>\s*$'), false
    FROM stations_in_boxes
    LEFT JOIN (FROM inventory_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id))
        USING (station_id)
    WHERE station_id IN (SELECT station_id FROM station_profile WHERE inventory_status = 'failed')
)
SELECT stage, box_id, area_id, station_id, response_id, status,
       CASE WHEN response_id IS NULL THEN 'no_response' WHEN status IS NULL THEN 'transport_error'
            WHEN status <> 200 THEN 'http_error' WHEN is_fault THEN 'fault' ELSE 'malformed' END AS outcome,
       used_older
FROM failed_calls
UNION ALL
SELECT 'box', box_id, NULL, NULL, NULL, NULL, 'invalid_box', false
FROM search_boxes
WHERE [len(lat_coords), list_count(lat_coords), len(lon_coords), list_count(lon_coords)] IS DISTINCT FROM [2, 2, 2, 2]
