-- uses: counted_values
WITH weather AS (
    SELECT * FROM counted_values QUALIFY reading_id = min(reading_id) OVER (PARTITION BY station_id, product, t)
), matched AS (
    SELECT l.*, if(p.t >= l.t - INTERVAL 60 MINUTE, p, NULL) AS air, if(w.t >= l.t - INTERVAL 60 MINUTE, w, NULL) AS wind
    FROM (FROM counted_readings WHERE product = 'water_level') AS l
    ASOF LEFT JOIN (FROM weather WHERE product = 'air_pressure') AS p ON p.station_id = l.station_id AND l.t >= p.t
    ASOF LEFT JOIN (FROM weather WHERE product = 'wind') AS w ON w.station_id = l.station_id AND l.t >= w.t
)
SELECT reading_id, station_id, t, v, air.t AS pressure_t, air.v AS pressure, wind.t AS wind_t,
       if(wind.units = 'english', wind.v * 1852 / 3600, wind.v) AS wind_speed, wind.d AS wind_direction
FROM matched
