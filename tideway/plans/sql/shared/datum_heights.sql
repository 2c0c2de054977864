-- uses: station_datums, known_datums
SELECT station_id, known AS datum, value * if(units IN ('feet', 'english'), 0.3048, 1)::DOUBLE AS height
FROM station_datums
JOIN known_datums ON name = if(known = 'NAVD', 'NAVD88', known)
QUALIFY pos = min(pos) OVER (PARTITION BY station_id, name) AND value IS NOT NULL
