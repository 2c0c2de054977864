-- uses: split_ranges, logged_records
SELECT request_id, t, block_no, attempt, pos, numbers['v'] AS v
FROM logged_records
SEMI JOIN split_ranges USING (request_id, block_no)
WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, t ORDER BY block_no, attempt, pos) = 1
