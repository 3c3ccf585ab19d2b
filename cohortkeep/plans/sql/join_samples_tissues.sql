SELECT DISTINCT data_file, file_format, md5, size, datasetid, collection_id, submission_id,
       genomics_sample03_id, experiment_id, s.subjectkey, s.src_subject_id, sample_id_original,
       s.sample_id_biorepository, site, species, nichd_btb02_id, brain_region, sex, race,
       genomics_subject02_id, phenotype, subject_sample_id_original, subject_biorepository
FROM normalize_samples s
LEFT JOIN join_tissues_subjects t
  ON s.src_subject_id IS NOT DISTINCT FROM t.src_subject_id
 AND s.subjectkey IS NOT DISTINCT FROM t.subjectkey
 AND s.sample_id_biorepository IS NOT DISTINCT FROM t.sample_id_biorepository
