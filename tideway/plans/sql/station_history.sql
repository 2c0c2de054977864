-- uses: good_documents
WITH seen AS (
    SELECT *, doc ->> 'name' AS name, (doc ->> 'lat')::DOUBLE AS lat, (doc ->> 'lng')::DOUBLE AS lon,
           doc ->> 'state' AS state
    FROM good_documents
), marked AS (
    SELECT *, struct_pack(name, lat, lon, state) IS DISTINCT FROM
                  lag(struct_pack(name, lat, lon, state)) OVER (PARTITION BY station_id ORDER BY response_id) AS opens
    FROM seen
), versions AS (
    SELECT station_id, version_no, name, lat, lon, state, arg_min(fetched_at, response_id) AS valid_from,
           count(*) AS n_documents
    FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY response_id))::INT AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (n_documents), lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
       n_documents
FROM versions
