-- uses: latest_documents
SELECT station_id, kind, doc ->> 'name' AS name,
       if(json_exists(doc, '$.lng'), doc ->> 'lat', NULL)::DOUBLE AS lat,
       if(json_exists(doc, '$.lat'), doc ->> 'lng', NULL)::DOUBLE AS lon,
       doc ->> '$.details.established' AS established,
       doc ->> '$.details.removed' AS removed,
       doc ->> '$.details.chart' AS chart,
       (doc ->> '$.details.timemeridian')::INT AS time_meridian,
       doc ->> '$.details.origyear' AS orig_year,
       coalesce(json_array_length(doc, '$.bins'), 0)::INT AS n_bins,
       coalesce(json_array_length(doc, '$.deployments'), 0)::INT AS n_deployments
FROM latest_documents
