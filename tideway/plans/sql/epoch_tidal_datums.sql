-- uses: gauge_levels, station_datums
WITH gauges AS (
    SELECT station_id, nullif(nullif(doc ->> '$.datums.ctrlStation', ''), station_id) AS control_id
    FROM latest_documents WHERE kind = 'water_level'
), hourly AS (
    SELECT station_id, date_trunc('hour', t) AS t,
           round(sum(round(coalesce(surveyed, level) * 1e9)) / (100 * count(*))) / 1e7 AS v
    FROM (SELECT station_id, t, arg_min(level, level_id) AS surveyed FROM survey_levels WHERE level NOTNULL GROUP BY ALL)
    FULL JOIN gauge_levels USING (station_id, t)
    GROUP BY 1, 2
), turns AS (
    SELECT *, t::DATE AS day, if(v > max(v) OVER earlier AND v >= max(v) OVER later, v, NULL) AS high,
           if(v < min(v) OVER earlier AND v <= min(v) OVER later, v, NULL) AS low
    FROM hourly
    WINDOW earlier AS (PARTITION BY station_id ORDER BY t
                       RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
           later AS (PARTITION BY station_id ORDER BY t
                     RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 3 HOUR FOLLOWING)
), days AS (
    SELECT station_id, day, avg(v) AS mean, sum(high) AS highs, count(high) AS n_highs, max(high) AS hh,
           sum(low) AS lows, count(low) AS n_lows, min(low) AS ll
    FROM turns GROUP BY ALL HAVING count(*) = 24
), sides AS (
    SELECT g.station_id, unnest([true, false]) AS is_own, unnest([own, control]) AS d
    FROM gauges AS g
    JOIN days AS own ON own.station_id = g.station_id
    JOIN days AS control ON control.station_id = g.control_id AND control.day = own.day
), means AS (
    SELECT station_id, is_own, count(*) AS n_days, avg(d.mean) AS msl,
           sum(d.highs) / sum(d.n_highs) AS mhw, sum(d.lows) / sum(d.n_lows) AS mlw,
           (mhw + mlw) / 2 AS mtl, mhw - mlw AS mn, (avg(d.hh) + avg(d.ll)) / 2 AS dtl, avg(d.hh) - avg(d.ll) AS gt
    FROM sides GROUP BY station_id, is_own
), accepted AS (
    SELECT station_id AS control_id, map(list(name), list(value * if(units = 'feet', 0.3048, 1))) AS listed
    FROM (FROM station_datums WHERE name NOTNULL QUALIFY pos = min(pos) OVER (PARTITION BY station_id, name))
    GROUP BY ALL
), derived AS (
    SELECT g.station_id, control_id, coalesce(o.n_days, 0)::INT AS n_days,
           listed['MSL'] + o.msl - c.msl AS msl, listed['MTL'] + o.mtl - c.mtl AS mtl,
           listed['DTL'] + o.dtl - c.dtl AS dtl,
           if(c.mn >= 1e-6, listed['MN'] * o.mn / c.mn, NULL) AS mn,
           if(c.gt >= 1e-6, listed['GT'] * o.gt / c.gt, NULL) AS gt
    FROM gauges AS g
    LEFT JOIN accepted USING (control_id)
    LEFT JOIN means AS o ON o.station_id = g.station_id AND o.is_own
    LEFT JOIN means AS c ON c.station_id = g.station_id AND NOT c.is_own
)
SELECT station_id, control_id,
       CASE WHEN control_id IS NULL THEN 'primary' WHEN n_days = 0 THEN 'no_overlap'
            WHEN msl + mtl + dtl + mn + gt IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
       n_days, msl, mtl, dtl, mn, gt, mtl + mn / 2 AS mhw, mtl - mn / 2 AS mlw, dtl + gt / 2 AS mhhw, dtl - gt / 2 AS mllw
FROM derived
