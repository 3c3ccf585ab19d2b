WITH RECURSIVE containers AS (
    SELECT * FROM latest_entities WHERE entity_type IN ('folder', 'project')
), tree AS (
    SELECT entity_id, name AS folder_path, [entity_id] AS chain
    FROM containers
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT entity_id FROM containers)
    UNION ALL
    SELECT c.entity_id, folder_path || '/' || name, list_append(chain, c.entity_id)
    FROM tree JOIN containers c ON c.parent_id = tree.entity_id
), beneath AS (
    SELECT unnest(chain) AS entity_id, parent_id, content_size
    FROM file_view f
    JOIN tree ON tree.entity_id = f.parent_id
    LEFT JOIN catalog_handles USING (handle_id)
)
SELECT entity_id, folder_path, (len(chain) - 1)::INTEGER AS depth,
       count(*) FILTER (parent_id = entity_id) AS n_direct, count(parent_id) AS n_files,
       coalesce(sum(content_size), 0)::DECIMAL(38, 0) AS total_bytes
FROM tree LEFT JOIN beneath USING (entity_id)
GROUP BY entity_id, folder_path, depth
