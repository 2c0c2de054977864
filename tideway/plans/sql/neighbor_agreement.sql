-- uses: station_neighbors, gauge_levels
SELECT station_a, station_b, count(*) AS n_times,
       avg(a.level - b.level) AS mean_difference, stddev_samp(a.level - b.level) AS sd_difference,
       if(count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1, corr(a.level, b.level), NULL) AS correlation
FROM (
    SELECT DISTINCT least(station_id, neighbor_id) AS station_a, greatest(station_id, neighbor_id) AS station_b
    FROM station_neighbors
    WHERE station_id <> neighbor_id
)
JOIN gauge_levels AS a ON a.station_id = station_a
JOIN gauge_levels AS b ON b.station_id = station_b AND b.t = a.t
GROUP BY station_a, station_b
HAVING n_times >= 24
