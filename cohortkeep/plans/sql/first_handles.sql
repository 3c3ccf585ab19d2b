-- Each checksum with the handle of the first version that holds it.
SELECT md5, first(handle_id ORDER BY entity_id, version_number) AS known_handle_id
FROM stored_versions
GROUP BY md5
