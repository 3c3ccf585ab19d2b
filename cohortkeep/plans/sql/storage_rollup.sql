SELECT CASE grouping(collection_id, submission_id, file_type) WHEN 0 THEN 'file_type'
            WHEN 1 THEN 'submission' WHEN 3 THEN 'collection' ELSE 'all' END AS level,
       collection_id, submission_id, file_type, count(*) AS n_files,
       count(*) - count(size) AS n_unsized, count(DISTINCT lower(md5sum)) AS n_checksums,
       coalesce(sum(size), 0)::DECIMAL(38, 0) AS total_bytes
FROM collection_files
GROUP BY ROLLUP (collection_id, submission_id, file_type)
