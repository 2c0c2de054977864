-- uses: station_core
WITH distances AS (
    SELECT s.station_id, g.station_id AS gauge_id,
           sin(radians(g.lat - s.lat) / 2) ^ 2
               + cos(radians(s.lat)) * cos(radians(g.lat)) * sin(radians(g.lon - s.lon) / 2) ^ 2 AS haversine,
           floor(2 * 6371000 * asin(sqrt(least(haversine, 1))) + 0.5)::BIGINT AS distance_m
    FROM station_core AS s
    JOIN station_core AS g ON g.lat BETWEEN s.lat - 1 AND s.lat + 1
    WHERE s.kind <> 'water_level' AND g.kind = 'water_level' AND s.lon IS NOT NULL AND g.lon IS NOT NULL
)
SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, gauge_id))::INT AS nearness,
       gauge_id, distance_m
FROM distances
WHERE distance_m <= 100000
QUALIFY nearness <= 3
