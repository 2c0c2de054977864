-- uses: inventory_parameters
SELECT station_id, label, first(first_text ORDER BY pos) AS start_date, last(last_text ORDER BY pos) AS end_date,
       count(*)::INT AS n_segments
FROM inventory_parameters
GROUP BY ALL
