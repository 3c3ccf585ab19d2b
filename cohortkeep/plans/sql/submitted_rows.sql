-- The data rows of the manifests of every loaded submission.
SELECT collection_id, submission_id, manifest_type, row_no, cells
FROM loaded_submissions
JOIN first_matching_manifest USING (submission_id)
JOIN template_data_rows USING (file_id)
