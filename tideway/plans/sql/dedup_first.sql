-- uses: winning_records
SELECT request_id, t, block_no, pos, fields['v'] AS v_text FROM winning_records
