-- uses: listed_stations
WITH firsts AS (
    SELECT * FROM listed_stations
    WHERE station_id IS NOT NULL
    QUALIFY pos = min(pos) OVER (PARTITION BY response_id, station_id)
), steps AS (
    SELECT area_id, response_id, lag(response_id) OVER (PARTITION BY area_id ORDER BY response_id) AS previous_id
    FROM good_listings
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT f.* REPLACE (s.response_id AS response_id) FROM steps AS s JOIN firsts AS f ON f.response_id = s.previous_id
), later AS (
    SELECT * FROM firsts SEMI JOIN steps USING (response_id)
), compared AS (
    SELECT response_id, station_id,
           unnest(CASE WHEN o.pos IS NULL THEN ['added']
                       WHEN n.pos IS NULL THEN ['removed']
                       ELSE [if(o.lat IS DISTINCT FROM n.lat OR o.lon IS DISTINCT FROM n.lon, 'moved', NULL),
                             if(o.name IS DISTINCT FROM n.name, 'renamed', NULL)] END) AS change_type,
           area_id, o.name AS old_name, n.name AS new_name, o.lat AS old_lat, n.lat AS new_lat,
           o.lon AS old_lon, n.lon AS new_lon
    FROM earlier AS o
    FULL JOIN later AS n USING (area_id, response_id, station_id)
)
SELECT * FROM compared WHERE change_type IS NOT NULL
