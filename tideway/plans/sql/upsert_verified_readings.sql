-- uses: deliveries
SELECT series.*, t, reading_id, v, f, q,
       first_value(v) OVER (PARTITION BY series, t ORDER BY reading_id) AS first_v,
       v IS DISTINCT FROM first_v AS revised
FROM deliveries
WHERE product = 'water_level'
QUALIFY row_number() OVER (PARTITION BY series, t ORDER BY if(q = 'v', reading_id, NULL) DESC NULLS LAST, reading_id) = 1
