SELECT response_id, age_pos, row_pos, guid, datasetid, record_id,
       count(DISTINCT nichd_btb02_id) AS n_tissues,
       count(DISTINCT genomics_subject02_id) AS n_subjects,
       CASE WHEN n_tissues = 0 THEN 'no_tissue' WHEN n_subjects = 0 THEN 'no_subject'
            WHEN n_tissues > 1 OR n_subjects > 1 THEN 'ambiguous' ELSE 'ok' END AS verdict
FROM current_records
LEFT JOIN join_tissues_subjects t
  ON el['src_subject_id'] IS NOT DISTINCT FROM t.src_subject_id
 AND el['subjectkey'] IS NOT DISTINCT FROM t.subjectkey
 AND el['sample_id_biorepository'] IS NOT DISTINCT FROM t.sample_id_biorepository
WHERE short_name = 'genomics_sample03'
GROUP BY response_id, age_pos, row_pos, guid, datasetid, record_id
