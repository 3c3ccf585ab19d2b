SELECT line_id, parent_id, coalesce(file_name, split_part(data_file, '/', -1)) AS name,
       lower(u.md5) AS md5,
       CASE WHEN parent_id IS NULL OR u.md5 IS NULL
                OR regexp_matches(data_file, '(?s)^s3://Study_Mirror/.') IS NOT true THEN 'reject'
            WHEN known_handle_id IS NOT NULL THEN 'reuse' ELSE 'create' END AS action,
       if(action = 'reuse', known_handle_id, NULL) AS handle_id,
       if(action = 'create', data_file[19:], NULL) AS object_key,
       if(action = 'create', try_cast(regexp_extract(size, '^[0-9]{1,18}$') AS BIGINT), NULL)
           AS content_size,
       CASE WHEN action != 'create' THEN NULL
            WHEN ltrim(split_part(data_file, '/', -1), '.') LIKE '%.gz' THEN 'application/x-gzip'
            WHEN ltrim(split_part(data_file, '/', -1), '.') LIKE '%.zip' THEN 'application/zip'
            ELSE 'application/octet-stream' END AS content_type,
       if(action = 'create', '501', NULL) AS storage_location_id
FROM upload_manifest u LEFT JOIN first_handles h ON h.md5 = lower(u.md5)
