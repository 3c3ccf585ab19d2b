SELECT collection_id, submission_id, row_no, cells['subjectkey'] AS subjectkey,
       cells['experiment_id'] AS experiment_id, cells['src_subject_id'] AS src_subject_id,
       cells['sample_id_original'] AS sample_id_original,
       cells['sample_id_biorepository'] AS sample_id_biorepository,
       cells['sample_description'] AS sample_description, cells['sample_amount'] AS sample_amount,
       cells['site'] AS site, cells['comments_misc'] AS comments_misc,
       cells['data_file1'] AS data_file1, cells['data_file1_type'] AS data_file1_type
FROM submitted_rows
WHERE manifest_type = 'genomics_sample'
