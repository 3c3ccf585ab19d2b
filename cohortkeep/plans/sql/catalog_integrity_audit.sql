SELECT 'no_handle' AS finding, entity_id, version_number, handle_id
FROM catalog_entities ANTI JOIN catalog_handles USING (handle_id)
WHERE entity_type = 'file'
UNION ALL
SELECT 'md5_differs', entity_id, version_number, handle_id
FROM catalog_entities JOIN catalog_handles USING (handle_id)
WHERE entity_type = 'file' AND lower(md5) != lower(content_md5)
UNION ALL
SELECT 'no_parent', entity_id, version_number, handle_id
FROM latest_entities
WHERE parent_id NOT IN (SELECT entity_id FROM catalog_entities)
UNION ALL
SELECT 'unused_handle', NULL, NULL, handle_id
FROM catalog_handles ANTI JOIN catalog_entities USING (handle_id)
