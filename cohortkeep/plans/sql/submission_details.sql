SELECT submission_id, collection_id, collection_title, submission_status, dataset_title,
       dates[1] AS created_at, dates[2] AS modified_at
FROM answered_submissions
WHERE is_current AND endpoint = 'submission'
