-- uses: keyed_blocks, fetched_records
WITH reached AS (
    SELECT *, max(block_end) OVER (
        PARTITION BY call ORDER BY block_begin RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS reach
    FROM keyed_blocks WHERE outcome = 'ok'
), opened AS (
    SELECT *, max(if(block_begin <= reach, NULL, block_begin)) OVER (PARTITION BY call ORDER BY block_begin) AS first_t
    FROM reached
), periods AS (
    SELECT call, station_id, product, datum, bin_num, interval_code, units, time_zone, first_t, max(block_end) AS last_t
    FROM opened GROUP BY ALL
), kept AS (
    SELECT DISTINCT call, t, CASE WHEN t IS NULL AND r.product = 'monthly_mean'
                                  THEN try_strptime(fields['year'] || '-' || fields['month'], '%Y-%m') END AS month
    FROM fetched_records AS r JOIN keyed_blocks USING (request_id, block_no)
)
SELECT * EXCLUDE (call),
       (SELECT count(*) FROM kept WHERE call = p.call AND coalesce(t, month) BETWEEN first_t AND last_t) AS n_records
FROM periods AS p
