-- uses: fetched_records
SELECT request_id, block_no, pos, t_text, t FROM fetched_records
