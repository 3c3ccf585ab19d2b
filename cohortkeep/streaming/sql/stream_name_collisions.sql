SELECT basename, count(DISTINCT file_remote_path) AS n_paths, min(file_id) AS first_file_id
FROM associated_files
GROUP BY basename
HAVING n_paths > 1
