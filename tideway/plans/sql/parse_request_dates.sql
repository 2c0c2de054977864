WITH bounds AS (
    SELECT request_id, side,
           CASE WHEN regexp_full_match(typed, '(\d{8}|\d\d?/\d\d?/\d{4})( ([01]?\d|2[0-3]):[0-5]?\d)?')
                 AND NOT regexp_matches(typed, '^0000|/0000')
                THEN try_strptime(typed, ['%Y%m%d', '%Y%m%d %H:%M', '%m/%d/%Y', '%m/%d/%Y %H:%M']) END AS ts
    FROM data_requests, LATERAL (VALUES ('begin', begin_date), ('end', end_date)) AS b(side, typed)
)
SELECT request_id,
       max(ts) FILTER (side = 'begin') AS begin_ts,
       max(ts) FILTER (side = 'end') AS end_ts,
       strftime(begin_ts, '%Y%m%d %H:%M') AS begin_text,
       strftime(end_ts, '%Y%m%d %H:%M') AS end_text,
       min(side) FILTER (ts IS NULL) AS bad_bound
FROM bounds
GROUP BY request_id
