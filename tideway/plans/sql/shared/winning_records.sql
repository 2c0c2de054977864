-- uses: fetched_records
SELECT * FROM fetched_records
WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, t ORDER BY block_no, pos) = 1
