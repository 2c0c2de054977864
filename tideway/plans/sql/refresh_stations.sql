-- uses: station_catalog, good_documents
WITH listed AS (
    SELECT station_id, name, lat, lon FROM station_catalog WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY response_id DESC, pos) = 1
), held AS (
    SELECT station_id, response_id AS previous_response_id, fetched_at, doc FROM good_documents
    WHERE fetched_at < '2024-11-10'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id)
), called AS (
    SELECT station_id, max(response_id) AS last_call FROM metadata_responses WHERE fetched_at < '2024-11-10' GROUP BY ALL
), newest AS (
    SELECT station_id, max(response_id) AS newest_id FROM good_documents GROUP BY ALL
)
SELECT station_id,
       CASE WHEN last_call IS NULL THEN 'new'
            WHEN last_call IS DISTINCT FROM previous_response_id THEN 'failed'
            WHEN (name, lat, lon) IS DISTINCT FROM (doc ->> 'name', (doc ->> 'lat')::DOUBLE, (doc ->> 'lng')::DOUBLE)
                THEN 'changed'
            WHEN fetched_at < TIMESTAMP '2024-11-10' - INTERVAL 365 DAYS THEN 'expired' END AS reason,
       previous_response_id,
       if(reason IS NULL, previous_response_id, newest_id) AS response_id,
       response_id IS DISTINCT FROM previous_response_id AS is_refreshed,
       NULL::TIMESTAMP AS not_before
FROM listed LEFT JOIN held USING (station_id) LEFT JOIN called USING (station_id) LEFT JOIN newest USING (station_id)
