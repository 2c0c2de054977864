-- uses: latest_documents
WITH RECURSIVE controls AS (
    SELECT station_id AS gauge, nullif(nullif(doc ->> '$.datums.ctrlStation', ''), station_id) AS control
    FROM latest_documents
    WHERE kind = 'water_level'
), walks(station_id, here, visited) AS (
    SELECT gauge, gauge, []::VARCHAR[] FROM controls
    UNION ALL
    SELECT station_id, control, list_append(visited, here)
    FROM walks JOIN controls ON gauge = here
    WHERE control IS NOT NULL AND NOT list_contains(visited, here)
)
SELECT station_id,
       CASE WHEN gauge IS NULL THEN 'broken' WHEN control IS NULL THEN 'rooted' ELSE 'loop' END AS outcome,
       if(outcome = 'rooted', here, NULL) AS root_id,
       if(outcome = 'rooted', len(visited), NULL)::INT AS hops
FROM walks
LEFT JOIN controls ON gauge = here
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY station_id)
