-- The listed data files with their content and text.
SELECT f.*, content, text
FROM listed_files f LEFT JOIN object_texts ON uri = file_remote_path
WHERE file_type = 'Submission Data File'
