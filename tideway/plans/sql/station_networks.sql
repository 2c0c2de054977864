-- uses: station_neighbors
WITH RECURSIVE links AS (
    SELECT station_id AS here, neighbor_id AS there FROM station_neighbors WHERE neighbor_id IS NOT NULL
    UNION SELECT neighbor_id, station_id FROM station_neighbors WHERE neighbor_id IS NOT NULL
), reachable(station_id, other) AS (
    SELECT id, id FROM (SELECT station_id FROM latest_documents UNION SELECT here FROM links) AS ids(id)
    UNION
    SELECT station_id, there FROM reachable JOIN links ON other = here
)
SELECT station_id, min(other) AS network_id, count(*) AS network_size FROM reachable GROUP BY station_id
