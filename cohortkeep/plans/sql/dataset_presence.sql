SELECT DISTINCT dataset_id AS datasetid,
       if(dataset_id IN (SELECT notes['datasetid'] FROM file_view), 'exists', 'not_exists')
           AS status
FROM dataset_map
WHERE short_name = 'genomics_sample03' AND dataset_id IS NOT NULL
