-- uses: logged_answers
SELECT *,
       fields['t'] AS t_text,
       CASE WHEN regexp_full_match(t_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND t_text NOT LIKE '0000%'
            THEN try_strptime(t_text, '%Y-%m-%d %H:%M') END AS t,
       map_from_entries([
           {key: e.key, value: try_cast(trim(e.value) AS DOUBLE)}
           FOR e IN map_entries(fields)
           IF regexp_full_match(e.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       ]) AS numbers
FROM (
    SELECT request_id, block_no, attempt, fetched_at, product,
           unnest(range(n_records))::INT AS pos,
           unnest(json_transform(records, '["MAP(VARCHAR, VARCHAR)"]')) AS fields
    FROM logged_answers
    WHERE outcome = 'ok'
)
