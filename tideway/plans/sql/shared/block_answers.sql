-- uses: fetch_responses, logged_answers
SELECT b.*, f.attempt, f.status, f.reason, a.fetched_at, a.product, a.message, a.n_records,
       coalesce(a.outcome, 'transport_error') AS outcome
FROM split_ranges AS b
JOIN fetch_responses AS f USING (request_id, block_no)
LEFT JOIN logged_answers AS a USING (request_id, block_no, attempt)
