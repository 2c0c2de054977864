SELECT station_id, product, count(*) AS n_requests, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM data_requests
WHERE station_id IS NOT NULL AND product IS NOT NULL
GROUP BY station_id, product
QUALIFY n_requests >= 0.005 * n_total
