SELECT collection_id, collection_title, submission_id, submission_status, dataset_title
FROM answered_submissions
WHERE is_current AND endpoint = 'collection' AND submission_status = 'Upload Completed'
