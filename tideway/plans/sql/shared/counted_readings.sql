-- uses: deliveries
SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY series, t ORDER BY reading_id) = 1
