-- uses: split_ranges
WITH attempts AS (
    SELECT DISTINCT * FROM series_responses WHERE attempt BETWEEN 1 AND 4
), deciding AS (
    SELECT *, sum(if(retry_after > 0, retry_after, attempt - 1))
                  OVER (w ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS waited
    FROM attempts
    WINDOW w AS (PARTITION BY request_id, block_no)
    QUALIFY attempt = coalesce(min(attempt) FILTER (status NOT IN (429, 500, 502, 503, 504)) OVER w, max(attempt) OVER w)
)
SELECT request_id, block_no, attempt, status, reason, body, coalesce(waited, 0)::BIGINT AS wait_seconds
FROM split_ranges
LEFT JOIN deciding USING (request_id, block_no)
