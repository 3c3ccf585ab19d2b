SELECT collection_id, file_id, submission_id, file_remote_path, CASE
    WHEN regexp_matches(file_remote_path, '(?s)^s3://Archive_(Pool|Central_[1-4])/.')
    THEN 's3://Study_Mirror/collection_' || collection_id || '/' || replace(
        regexp_replace(file_remote_path, '^s3://[^/]+/', ''), 'archive_data/DataSubmissions',
        'submission_' || submission_id || '/archive_data/DataSubmissions')
    WHEN regexp_matches(file_remote_path, '(?s)^s3://[^/]+/.') THEN file_remote_path END AS location
FROM collection_files
