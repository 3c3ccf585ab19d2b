-- What registering the upload manifest stores, apart from the IDs that it draws.
WITH accepted AS (
    SELECT parent_id, name, min(p.md5) AS md5, min(handle_id) AS reused_handle_id,
           min(file_format) AS file_format, min(datasetid) AS datasetid,
           min(subjectkey) AS subjectkey,
           min(sample_id_original) AS sample_id_original, min(site) AS site
    FROM registration_plan p JOIN upload_manifest USING (line_id, parent_id)
    WHERE action != 'reject'
    GROUP BY parent_id, name
    HAVING count(DISTINCT [
               data_file, p.md5, file_format, datasetid, subjectkey, sample_id_original, site]) = 1
       AND count(*) FILTER (expected_handle_id != handle_id) = 0
)
SELECT a.*, old_entity_id,
       CASE WHEN old_entity_id IS NULL THEN 'created' WHEN old_md5 = md5 THEN 'same_version'
            ELSE 'new_version' END AS outcome,
       coalesce(old_version, 0) + (outcome != 'same_version')::INTEGER AS version_number
FROM accepted a LEFT JOIN first_files_by_name USING (parent_id, name)
