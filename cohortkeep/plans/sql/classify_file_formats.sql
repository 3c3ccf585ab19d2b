SELECT file_id, basename,
       if(contains(basename, '.'), basename[strpos(basename, '.') + 1:], NULL) AS file_extension,
       CASE WHEN ltrim(basename, '.') LIKE '%.gz' THEN 'application/x-gzip'
            WHEN ltrim(basename, '.') LIKE '%.zip' THEN 'application/zip'
            ELSE 'application/octet-stream' END AS content_type
FROM listed_files
WHERE file_remote_path IS NOT NULL
