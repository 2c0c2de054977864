SELECT area_id, response_id, json_extract(listed, '$[*]') AS entries
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.stations') END AS listed FROM catalog_responses)
WHERE status = 200 AND json_type(listed) = 'ARRAY'
