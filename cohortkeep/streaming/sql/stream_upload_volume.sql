SELECT collection_id, (try_strptime(
           regexp_extract(created_date, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[-+]\d{4}$'),
           '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC')::DATE AS upload_day,
       count(*) AS n_files, coalesce(sum(size), 0)::DECIMAL(38, 0) AS total_bytes
FROM collection_files
WHERE upload_day IS NOT NULL
GROUP BY collection_id, upload_day
