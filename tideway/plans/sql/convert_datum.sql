-- uses: counted_readings, datum_heights
SELECT reading_id, station_id, c.datum, units, t, v,
       v + (source.height - target.height) / unit_m AS v_target,
       CASE WHEN c.datum NOT IN (FROM known_datums) THEN 'invalid_datum'
            WHEN station_id NOT IN (SELECT station_id FROM latest_documents) THEN 'no_document'
            WHEN source.height IS NULL OR target.height IS NULL THEN 'no_height' END AS error_code
FROM counted_readings AS c
LEFT JOIN datum_heights AS source USING (station_id, datum)
LEFT JOIN (FROM datum_heights WHERE datum = 'MSL') AS target USING (station_id)
WHERE c.datum IS NOT NULL
