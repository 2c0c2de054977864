-- uses: deliveries
SELECT series.*, t, reading_id, v, lead(t) OVER w AS previous_t, lead(v) OVER w AS previous_v,
       CASE WHEN v > previous_v THEN 'rising' WHEN v < previous_v THEN 'falling'
            WHEN v = previous_v THEN 'steady' END AS trend
FROM (
    SELECT * FROM deliveries
    WHERE v IS NOT NULL AND product NOT IN ('predictions', 'currents_predictions', 'ofs_water_level')
    QUALIFY row_number() OVER (PARTITION BY series, t ORDER BY reading_id) = 1
)
WINDOW w AS (PARTITION BY series ORDER BY t DESC)
QUALIFY row_number() OVER w = 1
