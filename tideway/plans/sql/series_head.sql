-- uses: order_series
SELECT request_id, row_no::INT AS row_no, block_no, pos, t, v_text, count(*) OVER (PARTITION BY request_id) AS n_rows
FROM order_series
QUALIFY row_no <= 5
