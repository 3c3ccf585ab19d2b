SELECT w.md5, w.parent_id, entity_id, version_number, name
FROM (SELECT DISTINCT lower(md5) AS md5, parent_id FROM upload_manifest WHERE md5 IS NOT NULL) w
LEFT JOIN catalog_entities e
  ON lower(e.md5) = w.md5 AND (w.parent_id IS NULL OR e.parent_id = w.parent_id)
QUALIFY row_number() OVER (PARTITION BY w.md5, w.parent_id ORDER BY entity_id, version_number) = 1
