-- uses: valid_requests
SELECT request_id, i::INT AS block_no, n_blocks,
       begin_ts + to_days((i * block_days)::INT) AS block_begin,
       if(n_blocks = 1, end_ts, least(block_begin + to_days(block_days), end_ts)) AS block_end
FROM (SELECT *, unnest(range(n_blocks)) AS i FROM valid_requests)
