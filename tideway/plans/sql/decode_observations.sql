-- uses: logged_records
SELECT request_id, block_no, attempt, pos, field_name, t, fields[field_name] AS field_value
FROM (SELECT *, unnest(map_keys(fields)) AS field_name FROM logged_records)
WHERE field_name <> 't'
