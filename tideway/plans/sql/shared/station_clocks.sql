-- uses: latest_documents
SELECT station_id, to_hours((doc ->> 'timezonecorr')::INT) AS standard_offset,
       (doc ->> 'observedst')::BOOLEAN AS observe_dst, iana_name
FROM latest_documents
LEFT JOIN zone_names ON zone_code = (doc ->> 'timezone')
