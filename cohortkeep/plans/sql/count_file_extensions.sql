SELECT submission_id, file_extension, count(*) AS n_files
FROM classify_file_formats JOIN listed_files USING (file_id)
WHERE file_extension IS NOT NULL
GROUP BY ALL
