-- uses: fetch_responses, logged_records
SELECT * FROM logged_records SEMI JOIN fetch_responses USING (request_id, block_no, attempt)
