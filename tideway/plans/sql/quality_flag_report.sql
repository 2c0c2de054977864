-- uses: deliveries
WITH slots AS (
    SELECT *, count(*) OVER slot AS n_rows, bool_or(q = 'v') OVER slot AS verified,
           count(DISTINCT v) OVER slot AS n_distinct
    FROM deliveries
    WINDOW slot AS (PARTITION BY series, t)
    QUALIFY row_number() OVER (slot ORDER BY reading_id) = 1
)
SELECT station_id, product, date_trunc('month', t)::DATE AS month_start,
       sum(n_rows)::BIGINT AS n_rows, count(*) AS n_slots,
       count(*) FILTER (v IS NULL) AS n_empty,
       count(*) FILTER (list_contains([trim(item) FOR item IN string_split(f, ',')], '1')) AS n_flagged,
       count(*) FILTER (loaded_at > t + INTERVAL 48 HOUR) AS n_late,
       count(*) FILTER (verified) AS n_verified,
       count(*) FILTER (n_distinct > 1) AS n_conflicting
FROM slots
GROUP BY ALL
