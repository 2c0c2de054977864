-- uses: latest_documents
SELECT station_id, section, header, unnest(range(len(entries)))::INT AS pos, unnest(entries) AS entry
FROM (
    SELECT station_id, split_part(path, '.', 1) AS section,
           json_transform(doc -> section, '{"units": "VARCHAR", "epoch": "VARCHAR", "accepted": "VARCHAR"}') AS header,
           coalesce(json_extract(json_extract(doc, '$.' || path), '$[*]'), []) AS entries
    FROM latest_documents, unnest([
        'datums.datums', 'harmonicConstituents.HarmonicConstituents', 'sensors.sensors', 'benchmarks.benchmarks',
        'nearby.stations', 'products.products', 'notices.notices', 'disclaimers.disclaimers', 'bins', 'deployments'
    ]) AS lists(path)
)
