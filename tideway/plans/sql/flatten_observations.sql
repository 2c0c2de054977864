-- uses: fetch_responses, logged_answers
WITH RECURSIVE sent AS (
    SELECT request_id, block_no, unnest(range(n_records))::INT AS pos, unnest(json_extract(records, '$[*]')) AS node
    FROM logged_answers SEMI JOIN fetch_responses USING (request_id, block_no, attempt)
    WHERE outcome = 'ok'
), walk AS (
    SELECT *, []::VARCHAR[] AS names, []::UBIGINT[] AS places FROM sent
    UNION ALL
    SELECT request_id, block_no, pos, member.value, list_append(names, member.key), list_append(places, member.id)
    FROM walk, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
)
SELECT request_id, block_no, pos, array_to_string(names, '.') AS field_name,
       CASE coalesce(json_type(node), 'NULL')
            WHEN 'NULL' THEN 'json_null' WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS value_type,
       CASE value_type WHEN 'number' THEN node::DOUBLE END AS num_value,
       CASE value_type WHEN 'boolean' THEN node::BOOLEAN END AS bool_value,
       CASE value_type WHEN 'text' THEN node ->> '$' END AS text_value,
       CASE value_type WHEN 'list' THEN json_array_length(node)::INT END AS n_items,
       CASE value_type WHEN 'list' THEN node::VARCHAR END AS list_json
FROM walk
WHERE names <> [] AND json_type(node) IS DISTINCT FROM 'OBJECT'
QUALIFY row_number() OVER (
    PARTITION BY request_id, block_no, pos, field_name ORDER BY len(names) > 1 DESC, places DESC) = 1
