SELECT station_id, body
FROM inventory_responses
WHERE regexp_full_match(station_id, '[0-9]{7}')
QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id)
    AND status = 200
    AND regexp_matches(body, '(?s)<DataInventory.*</soapenv:Envelope>\s*$')
