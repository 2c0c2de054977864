-- uses: fetched_records
WITH kept AS (
    SELECT * FROM fetched_records WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, t ORDER BY block_no, pos) = 1
)
SELECT request_id, t, station_id, r.product, r.block_no, r.pos, k.block_no AS kept_block_no, k.pos AS kept_pos,
       r.fields['v'] AS v_text, k.fields['v'] AS kept_v_text,
       coalesce(array_to_string([
           name FOR name IN list_sort(list_distinct(map_keys(r.fields) || map_keys(k.fields)))
           IF r.fields[name] IS DISTINCT FROM k.fields[name]
       ], ','), '') AS differing_fields
FROM fetched_records AS r
JOIN kept AS k USING (request_id, t)
JOIN data_requests USING (request_id)
WHERE (r.block_no, r.pos) <> (k.block_no, k.pos)
