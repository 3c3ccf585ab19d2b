-- The entity versions whose handle exists.
SELECT entity_id, version_number, lower(md5) AS md5, handle_id, file_name, content_size,
       bucket_name,
       object_key
FROM catalog_entities JOIN catalog_handles USING (handle_id)
