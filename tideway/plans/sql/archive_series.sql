-- uses: effective_requests, winning_records
SELECT station_id, product, bin_num, datum, units, t, request_id,
       numbers['v'] AS v, nullif(fields['f'], '') AS f, nullif(fields['q'], '') AS q
FROM winning_records
JOIN effective_requests USING (request_id, product)
WHERE time_zone = 'gmt'
QUALIFY row_number() OVER (PARTITION BY station_id, product, bin_num, datum, units, t
                           ORDER BY submitted_at, request_id) = 1
