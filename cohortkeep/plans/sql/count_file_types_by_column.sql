SELECT experiment_id, sample_description, data_file_type, count(*) AS n_files
FROM declared_file_types
WHERE experiment_id NOT IN ('', 'nan') AND sample_description NOT IN ('', 'nan')
  AND subjectkey IS DISTINCT FROM 'GUID_REFERENCE01'
GROUP BY ALL
