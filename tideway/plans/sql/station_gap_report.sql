-- uses: block_answers, effective_requests, latest_documents
WITH blocks AS (
    SELECT struct_pack(station_id, product, datum, bin_num, interval_code, units, time_zone) AS arguments,
           dense_rank() OVER (ORDER BY arguments) AS call_no, request_id, block_begin, block_end, outcome = 'ok' AS good
    FROM (SELECT * EXCLUDE (product) FROM block_answers) JOIN effective_requests USING (request_id)
    WHERE block_begin < block_end
), pieces AS (
    SELECT call_no, t, lead(t) OVER (PARTITION BY call_no ORDER BY t) AS next_t
    FROM (SELECT DISTINCT call_no, unnest([block_begin, block_end]) AS t FROM blocks)
), open_pieces AS (
    SELECT call_no, t, next_t, lag(next_t) OVER (PARTITION BY call_no ORDER BY t) IS DISTINCT FROM t AS opens
    FROM pieces JOIN blocks USING (call_no)
    WHERE block_begin <= t AND next_t <= block_end
    GROUP BY call_no, t, next_t
    HAVING NOT bool_or(good)
), gaps AS (
    SELECT call_no, gap_begin, max(next_t) AS gap_end
    FROM (SELECT *, max(if(opens, t, NULL)) OVER (PARTITION BY call_no ORDER BY t) AS gap_begin FROM open_pieces)
    GROUP BY ALL
)
SELECT arguments.*, gap_begin, gap_end, name, count(DISTINCT request_id) AS n_requests, min(request_id) AS first_request_id
FROM gaps
JOIN blocks USING (call_no)
LEFT JOIN (SELECT station_id AS named, doc ->> 'name' AS name FROM latest_documents) ON named = arguments.station_id
WHERE NOT good AND block_begin < gap_end AND gap_begin < block_end
GROUP BY arguments, gap_begin, gap_end, name
