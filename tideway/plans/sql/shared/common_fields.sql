-- uses: latest_documents
SELECT station_id, doc ->> 'name' AS name, doc ->> 'affiliations' AS affiliations,
       doc ->> 'portscode' AS ports_code, doc ->> 'tideType' AS tide_type, kind, doc
FROM latest_documents
