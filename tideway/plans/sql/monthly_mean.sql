-- uses: turning_points
SELECT *, (mhw + mlw) / 2 AS mtl, (mhhw + mllw) / 2 AS dtl, mhhw - mllw AS gt, mhw - mlw AS mn
FROM (
    SELECT series.*, date_trunc('month', t)::DATE AS month_start,
           count(*) AS n_values, avg(v) AS msl, min(v) AS lowest, max(v) AS highest,
           avg(v) FILTER (ty = 'HH') AS mhhw, avg(v) FILTER (ty IN ('H', 'HH')) AS mhw,
           avg(v) FILTER (ty IN ('L', 'LL')) AS mlw, avg(v) FILTER (ty = 'LL') AS mllw
    FROM counted_values
    LEFT JOIN (SELECT reading_id, ty FROM turning_points) USING (reading_id)
    WHERE product IN ('water_level', 'hourly_height', 'one_minute_water_level')
    GROUP BY ALL
)
