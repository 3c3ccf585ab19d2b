WITH paths AS (
    SELECT data_file, min(file_name) AS name, min(CASE
               WHEN regexp_matches(data_file, '(?s)^s3://Archive_(Pool|Central_[1-4])/.')
               THEN 's3://Study_Mirror/collection_' || collection_id || '/' || replace(
                   regexp_replace(data_file, '^s3://[^/]+/', ''), 'archive_data/DataSubmissions',
                   'submission_' || submission_id || '/archive_data/DataSubmissions')
               WHEN regexp_matches(data_file, '(?s)^s3://[^/]+/.') THEN data_file END) AS location,
           if(count(DISTINCT lower(md5)) = 1, min(lower(md5)), NULL) AS md5,
           (SELECT min(entity_id) FROM latest_entities
            WHERE entity_type = 'folder' AND latest_entities.name = 'archive_data') AS parent_id
    FROM file_manifest
    GROUP BY data_file
)
SELECT data_file, name, location, md5,
       CASE WHEN parent_id IS NULL OR md5 IS NULL
                OR starts_with(location, 's3://Study_Mirror/') IS NOT true THEN 'reject'
            WHEN known_handle_id IS NOT NULL THEN 'reuse' ELSE 'create' END AS action,
       if(action = 'reuse', known_handle_id, NULL) AS reused_handle_id,
       CASE WHEN action = 'reject' THEN 'rejected' WHEN old_entity_id IS NULL THEN 'created'
            WHEN old_md5 = md5 THEN 'same_version' ELSE 'new_version' END AS outcome,
       if(action = 'reject', NULL, coalesce(old_version, 0) + (outcome != 'same_version')::INTEGER)
           AS version_number
FROM paths
LEFT JOIN first_handles USING (md5)
LEFT JOIN first_files_by_name USING (parent_id, name)
