WITH RECURSIVE nodes AS (
    SELECT experiment_id, []::VARCHAR[] AS keys, s AS node FROM experiment_sections
    UNION ALL
    SELECT experiment_id, list_append(keys, child.key), coalesce(child.value, 'null'::JSON)
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS child
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
)
SELECT experiment_id, array_to_string(keys, '.') AS leaf_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       if(kind = 'list', NULL, node ->> '$') AS leaf_text,
       if(kind = 'list', json_array_length(node), NULL)::BIGINT AS list_length
FROM nodes
WHERE json_type(node) != 'OBJECT'
