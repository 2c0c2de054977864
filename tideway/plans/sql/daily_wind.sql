-- uses: counted_values
WITH winds AS (
    SELECT *, ((floor(d / 22.5 + 0.5) % 16 + 16) % 16)::INT AS sector,
           count(*) FILTER (v > 0) OVER (PARTITION BY series, t::DATE, sector) AS frequency
    FROM counted_values
    WHERE product = 'wind' AND d IS NOT NULL
)
SELECT series.*, t::DATE AS obs_date, count(*) AS n_values, avg(v) AS mean_speed, max(g) AS max_gust,
       avg(v * sin(radians(d))) AS east, avg(v * cos(radians(d))) AS north,
       first(sector ORDER BY frequency DESC, sector) FILTER (v > 0) AS prevailing_sector
FROM winds
GROUP BY ALL
