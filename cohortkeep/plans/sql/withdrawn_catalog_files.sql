WITH newest AS (
    SELECT response_id FROM answered_documents
    QUALIFY row_number() OVER (
        PARTITION BY guid, short_name, page ORDER BY fetched_at DESC, response_id DESC) = 1
), withdrawn AS (
    SELECT lower(e.md5sum) AS md5, max(fetched_at) AS last_seen_at
    FROM (SELECT response_id, fetched_at, unnest(counted) AS e FROM answered_records)
    WHERE starts_with(lower(e.name), 'data_file') AND starts_with(e.value, '<![CDATA[')
    GROUP BY md5
    HAVING NOT bool_or(response_id IN (SELECT response_id FROM newest))
)
SELECT entity_id, version_number, name, w.md5, notes['datasetid'] AS datasetid, last_seen_at
FROM file_view f JOIN withdrawn w ON lower(f.md5) = w.md5
