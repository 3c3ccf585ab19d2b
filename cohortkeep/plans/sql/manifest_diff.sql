SELECT collection_id, submission_id, row_no, subjectkey, experiment_id, src_subject_id,
       sample_id_original, sample_description, site, data_file1
FROM keyed_submitted_samples ANTI JOIN keyed_current_samples USING (key)
