SELECT uri, count(*) FILTER (NOT listed) AS n_references, count(*) FILTER (listed) AS n_listed,
       CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_references = 0 THEN 'unreferenced'
            WHEN count(DISTINCT lower(md5)) > 1 THEN 'md5_differs'
            WHEN count(DISTINCT size) > 1 THEN 'size_differs' ELSE 'ok' END AS verdict
FROM (
    SELECT uri, md5, size, false AS listed FROM file_references
    UNION ALL
    SELECT file_remote_path, md5sum, size, true FROM associated_files
)
WHERE uri IS NOT NULL
GROUP BY uri
