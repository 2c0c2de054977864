-- uses: fetched_records
WITH dated AS (
    SELECT product, date_trunc('month', fetched_at)::DATE AS month_start, fields FROM fetched_records
), totals AS (
    SELECT product, month_start, count(*) AS total,
           lag(month_start) OVER (PARTITION BY product ORDER BY month_start) AS previous_month
    FROM dated
    GROUP BY product, month_start
), held AS (
    SELECT product, month_start AS held_in, field_name, count(*) AS n_records, count(*) / max(total) AS share
    FROM (SELECT *, unnest(map_keys(fields)) AS field_name FROM dated)
    JOIN totals USING (product, month_start)
    GROUP BY ALL
)
SELECT product, month_start, field_name, previous_month,
       if(held_in = month_start, 'appeared', 'vanished') AS change_type, n_records, share
FROM totals
JOIN held USING (product)
WHERE previous_month IS NOT NULL AND held_in IN (month_start, previous_month)
QUALIFY count(*) OVER (PARTITION BY product, month_start, field_name) = 1
