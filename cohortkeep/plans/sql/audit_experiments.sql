SELECT t.experiment_id, t.submission_id, datasetid, grant_id, lab_group, data_liaison, sample_type,
       technology, pos IS NOT NULL AS mapped
FROM dataset_tracking t
LEFT JOIN dataset_map m
  ON t.experiment_id = m.experiment_id
 AND t.submission_id IS NOT DISTINCT FROM m.submission_id
 AND t.datasetid IS NOT DISTINCT FROM m.dataset_id
