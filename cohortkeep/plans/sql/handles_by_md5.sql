SELECT * FROM stored_versions WHERE md5 IN (SELECT lower(md5) FROM upload_manifest)
