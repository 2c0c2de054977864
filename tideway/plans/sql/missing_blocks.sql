-- uses: block_answers
SELECT request_id, block_no, n_blocks,
       strftime(block_begin, '%Y-%m-%dT%H:%M:%S') AS block_begin,
       strftime(block_end, '%Y-%m-%dT%H:%M:%S') AS block_end,
       outcome, status,
       CASE outcome
           WHEN 'transport_error' THEN concat_ws(': ', 'no answer', reason)
           WHEN 'http_error' THEN concat_ws(' ', 'HTTP status', status, reason)
           WHEN 'api_error' THEN concat_ws(' - ', 'the service refused the call', message, if(product = 'water_level',
               'six-minute levels do not reach back as far as hourly_height and high_low', NULL))
           ELSE 'the body is not JSON with an array of records' END AS error
FROM block_answers
WHERE outcome <> 'ok'
