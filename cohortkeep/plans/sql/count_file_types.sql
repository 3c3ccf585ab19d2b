SELECT experiment_id, data_file_type, count(*) AS n_files
FROM declared_file_types
WHERE experiment_id NOT IN ('', 'nan')
GROUP BY ALL
