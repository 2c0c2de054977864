-- uses: common_fields
SELECT * EXCLUDE (kind, doc),
       (doc ->> 'currbin')::INT AS curr_bin,
       doc ->> 'type' AS station_type,
       (doc ->> 'depth')::DOUBLE AS depth,
       doc ->> 'depthType' AS depth_type,
       doc ->> '$.currentpredictionoffsets.reference_id' AS reference_id,
       (doc ->> '$.currentpredictionoffsets.reference_bin')::INT AS reference_bin,
       (doc ->> '$.currentpredictionoffsets.flood_minutes')::INT AS flood_minutes,
       (doc ->> '$.currentpredictionoffsets.ebb_minutes')::INT AS ebb_minutes,
       (doc ->> '$.currentpredictionoffsets.slack_minutes')::INT AS slack_minutes,
       (doc ->> '$.currentpredictionoffsets.flood_ratio')::DOUBLE AS flood_ratio,
       (doc ->> '$.currentpredictionoffsets.ebb_ratio')::DOUBLE AS ebb_ratio
FROM common_fields
WHERE kind = 'predicted_currents'
