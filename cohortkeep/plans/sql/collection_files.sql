SELECT collection_id, f.*
FROM loaded_submissions JOIN submission_file_listing f USING (submission_id)
