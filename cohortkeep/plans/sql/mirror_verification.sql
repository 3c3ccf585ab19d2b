SELECT collection_id, file_id, location, count(filename) AS n_lines,
       CASE WHEN n_lines = 0 THEN 'absent'
            WHEN bool_or(lower(md5) != lower(md5sum)) THEN 'md5_differs'
            WHEN bool_or(m.size != f.size) THEN 'size_differs'
            WHEN bool_or(lower(md5) = lower(md5sum)) THEN 'verified'
            ELSE 'unverifiable' END AS verdict
FROM mirror_locations
JOIN associated_files f USING (file_id)
LEFT JOIN scan_checksum_manifests m ON filename = location
WHERE starts_with(location, 's3://Study_Mirror/')
GROUP BY collection_id, file_id, location
