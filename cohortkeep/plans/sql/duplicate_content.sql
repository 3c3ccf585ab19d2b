SELECT lower(md5sum) AS md5, size, count(DISTINCT file_remote_path) AS n_paths,
       count(DISTINCT submission_id) AS n_submissions, min(file_remote_path) AS keep_path,
       (size::HUGEINT * (n_paths - 1))::DECIMAL(38, 0) AS spare_bytes
FROM associated_files
WHERE file_remote_path IS NOT NULL AND md5sum IS NOT NULL AND size > 0
GROUP BY md5, size
HAVING n_paths > 1
