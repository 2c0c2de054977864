-- uses: document_entries
SELECT station_id, pos, entry ->> 'designation' AS designation, (entry ->> 'vm')::INT AS vm,
       (entry ->> 'lat')::DOUBLE AS lat, (entry ->> 'lng')::DOUBLE AS lon,
       (entry ->> 'published')::BOOLEAN AS published, entry ->> 'monumentCond' AS mark_condition,
       entry ->> 'description' AS description,
       try_cast(regexp_extract(entry ->> 'dateEst', '^\d{4}-\d\d-\d\d$') AS DATE) AS date_set
FROM document_entries
WHERE section = 'benchmarks'
