SELECT station_id, response_id, fetched_at, doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.stations[0]') END AS doc FROM metadata_responses)
WHERE status = 200 AND json_type(doc) = 'OBJECT'
