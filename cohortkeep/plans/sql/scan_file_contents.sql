WITH sorted AS (
    SELECT *, CASE file_type
        WHEN 'Submission Associated File' THEN 'associated' WHEN 'Submission Data File' THEN 'data'
        WHEN 'Submission Manifest File' THEN 'manifest'
        WHEN 'Submission Data Package' THEN 'package'
        WHEN 'Submission Ticket' THEN 'ticket' WHEN 'Submission Memento' THEN 'memento' END AS role
    FROM listed_files
)
SELECT file_id, submission_id, role,
       CASE WHEN role IN ('associated', 'package') THEN 'skipped' WHEN content IS NULL THEN 'absent'
            WHEN text IS NULL THEN 'binary' ELSE 'text' END AS content_state,
       octet_length(content) AS content_bytes, md5(content) AS content_md5
FROM sorted
LEFT JOIN object_texts ON uri = if(role IN ('associated', 'package'), NULL, file_remote_path)
WHERE role IS NOT NULL
