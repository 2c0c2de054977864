-- uses: common_fields
SELECT * EXCLUDE (kind, doc),
       doc ->> 'project' AS project,
       doc ->> 'project_type' AS project_type,
       doc ->> 'deployed' AS deployed,
       doc ->> 'retrieved' AS retrieved,
       doc ->> 'timezone_offset' AS timezone_offset,
       doc ->> 'chart' AS chart,
       (doc ->> 'observedst')::BOOLEAN AS observe_dst,
       coalesce(json_array_length(doc, '$.bins'), 0)::INT AS n_bins,
       coalesce(json_array_length(doc, '$.deployments'), 0)::INT AS n_deployments
FROM common_fields
WHERE kind = 'currents'
