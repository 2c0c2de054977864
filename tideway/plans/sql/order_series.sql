-- uses: dedup_first
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY block_no, pos) AS row_no FROM dedup_first
