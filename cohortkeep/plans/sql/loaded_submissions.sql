-- Each collection's completed submissions that could also be retrieved by their ID.
SELECT DISTINCT collection_id, submission_id
FROM collection_submissions
WHERE collection_id IS NOT NULL AND submission_id IN (SELECT submission_id FROM submission_details)
