-- uses: logged_answers
SELECT request_id, block_no, attempt, status, outcome, message,
       outcome = 'api_error' AND product IS NOT DISTINCT FROM 'water_level' AS suggest_other_product, n_records
FROM logged_answers
