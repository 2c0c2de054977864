-- uses: station_catalog
SELECT DISTINCT station_id FROM station_catalog WHERE regexp_full_match(station_id, '[0-9]{7}')
