SELECT entity_id, name[1:22] AS slug,
       hex(from_base64(translate(name[1:22], '-_', '+/') || '=='))::UUID::VARCHAR AS file_uuid,
       name[24:] AS original_name, uri
FROM file_view LEFT JOIN stable_file_ids i ON i.slug = name[1:22]
WHERE regexp_matches(name, '^[A-Za-z0-9_-]{21}[AQgw]_')
