-- uses: fetched_records
SELECT *, nullif(fields[field_name], '') AS sent, numbers[field_name] AS number
FROM (SELECT *, unnest(map_keys(fields)) AS field_name FROM fetched_records)
WHERE field_name <> 't'
