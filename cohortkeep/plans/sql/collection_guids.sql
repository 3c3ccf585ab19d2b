SELECT DISTINCT collection_id, guid
FROM loaded_submissions JOIN submission_guids USING (submission_id)
