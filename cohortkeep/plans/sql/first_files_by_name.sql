-- The file with the lowest ID for each folder and name.
SELECT parent_id, name, entity_id AS old_entity_id, version_number AS old_version,
       lower(md5) AS old_md5
FROM file_view
QUALIFY row_number() OVER (PARTITION BY parent_id, name ORDER BY entity_id) = 1
