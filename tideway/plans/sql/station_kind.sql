-- uses: latest_documents
SELECT station_id, kind FROM latest_documents
