SELECT t.src_subject_id, t.subjectkey, t.race, t.sex,
       t.sample_id_original AS sample_id_biorepository,
       nichd_btb02_id, brain_region, t.collection_id AS collection_id_x,
       s.collection_id AS collection_id_y, genomics_subject02_id, phenotype,
       subject_sample_id_original, subject_biorepository
FROM normalize_tissues t
LEFT JOIN normalize_subjects s
  ON t.src_subject_id IS NOT DISTINCT FROM s.src_subject_id
 AND t.subjectkey IS NOT DISTINCT FROM s.subjectkey
 AND t.race IS NOT DISTINCT FROM s.race
 AND t.sex IS NOT DISTINCT FROM s.sex
