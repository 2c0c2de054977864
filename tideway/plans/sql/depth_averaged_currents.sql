-- uses: counted_values, document_entries
WITH bins AS (
    SELECT station_id, (entry ->> 'num')::INT AS bin_num, (entry ->> 'depth')::DOUBLE AS depth
    FROM document_entries
    WHERE section = 'bins'
    QUALIFY pos = min(pos) OVER (PARTITION BY station_id, bin_num)
), deployments AS (
    SELECT station_id, pos, entry ->> 'id' AS deployment_id,
           try_strptime(entry ->> 'deployed', '%Y-%m-%d %H:%M:%S') AS deployed,
           if(coalesce(entry ->> 'retrieved', '') = '', TIMESTAMP 'infinity',
              try_strptime(entry ->> 'retrieved', '%Y-%m-%d %H:%M:%S')) AS retrieved
    FROM document_entries
    WHERE section = 'deployments'
), averaged AS (
    SELECT station_id, units, t, count(*) AS n_bins, avg(v * sin(radians(d))) AS east,
           avg(v * cos(radians(d))) AS north, avg(depth) AS mean_depth
    FROM counted_values
    JOIN bins USING (station_id, bin_num)
    WHERE product = 'currents' AND d IS NOT NULL AND depth IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, deployment_id
FROM averaged AS a
LEFT JOIN deployments AS p ON p.station_id = a.station_id AND deployed <= t AND t < retrieved
QUALIFY row_number() OVER (PARTITION BY a.station_id, units, t ORDER BY deployed DESC, pos) = 1
