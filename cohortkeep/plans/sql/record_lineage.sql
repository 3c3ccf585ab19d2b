SELECT response_id, age_pos, row_pos, guid, short_name, datasetid, collection_id AS collection_ids,
       coalesce(array_to_string(experiments, ','), '') AS experiment_ids,
       submission_id AS submission_ids
FROM current_records
