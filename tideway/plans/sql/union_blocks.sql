-- uses: effective_requests, fetched_records, deliveries
SELECT station_id, product, bin_num, datum, units, t, v, s, d, g, f, q, reading_id FROM deliveries
UNION ALL BY NAME
SELECT request_id, block_no, station_id, product, bin_num, datum, units, t,
       numbers['v'] AS v, numbers['s'] AS s, numbers['d'] AS d, numbers['g'] AS g,
       nullif(fields['f'], '') AS f, nullif(fields['q'], '') AS q
FROM fetched_records
JOIN effective_requests USING (request_id, product)
WHERE time_zone = 'gmt' AND t IS NOT NULL
