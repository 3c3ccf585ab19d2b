SELECT collection_id, submission_id, manifest_type, row_no, cells['subjectkey'] AS subjectkey,
       cells['src_subject_id'] AS src_subject_id, cells['sample_id_original'] AS sample_id_original,
       cells['sex'] AS sex, cells['gender'] AS gender, cells['race'] AS race,
       cells['phenotype'] AS phenotype, cells['brain_region'] AS brain_region
FROM submitted_rows
WHERE manifest_type != 'genomics_sample' AND collection_id IN (SELECT collection_id FROM labs)
