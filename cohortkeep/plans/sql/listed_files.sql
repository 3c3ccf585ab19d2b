-- The distinct rows of completely uploaded files.
SELECT DISTINCT * REPLACE (try_cast(regexp_extract(size, '^[0-9]{1,18}$') AS BIGINT) AS size),
       split_part(file_remote_path, '/', -1) AS basename
FROM submission_files
WHERE status = 'Complete'
