SELECT file_id, basename, count(*) OVER (PARTITION BY basename) AS n_same_name,
       n_same_name > 1 AS is_duplicate,
       if(is_duplicate, slug || '_' || basename, basename) AS file_name
FROM associated_files JOIN stable_file_ids ON uri = file_remote_path
