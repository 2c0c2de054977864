-- uses: gauge_levels, flood_thresholds
WITH marked AS (
    SELECT *, coalesce(lag(level) OVER w >= height AND lag(t) OVER w >= t - INTERVAL 60 MINUTE, false) AS continues
    FROM gauge_levels
    JOIN flood_thresholds USING (station_id)
    WHERE threshold = 'nos_minor'
    WINDOW w AS (PARTITION BY station_id ORDER BY t)
), floods AS (
    SELECT station_id, min(t) AS begin_t, max(t) AS end_t, count(*) AS n_levels, max(level) AS peak_level,
           first(t ORDER BY level DESC, t) AS peak_t
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station_id ORDER BY t) AS event_no
          FROM marked WHERE level >= height)
    GROUP BY station_id, event_no
)
SELECT floods.*, CASE WHEN bool_or(threshold = 'nos_major') THEN 'major'
                      WHEN bool_or(threshold = 'nos_moderate') THEN 'moderate'
                      ELSE 'minor' END AS severity
FROM floods
JOIN flood_thresholds USING (station_id)
WHERE peak_level >= height
GROUP BY ALL
