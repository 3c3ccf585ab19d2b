-- The latest versions that are files.
SELECT * FROM latest_entities WHERE entity_type = 'file'
