-- uses: station_core, inventory_parameters
SELECT station_id, name, lat, lon, kind,
       CASE WHEN NOT regexp_full_match(station_id, '[0-9]{7}') THEN 'ineligible'
            WHEN station_id IN (SELECT station_id FROM readable_inventories) THEN 'ok'
            ELSE 'failed' END AS inventory_status,
       count(pos)::INT AS n_segments,
       (count(DISTINCT [label]) FILTER (pos IS NOT NULL))::INT AS n_labels
FROM station_core
LEFT JOIN inventory_parameters USING (station_id)
GROUP BY station_id, name, lat, lon, kind
