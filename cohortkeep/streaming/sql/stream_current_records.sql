SELECT guid, short_name, page, age_pos, row_pos, response_id, datasetid, record_id,
       el['subjectkey'] AS subjectkey, el['experiment_id'] AS experiment_id,
       el['sample_id_original'] AS sample_id_original
FROM current_records
