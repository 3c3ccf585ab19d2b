SELECT collection_id, count(*) AS n_files, count(*) FILTER (held) AS n_registered,
       n_registered / n_files AS coverage,
       coalesce(sum(size) FILTER (held IS NOT true), 0)::DECIMAL(38, 0) AS pending_bytes
FROM (SELECT *, lower(md5sum) IN (SELECT lower(md5) FROM file_view) AS held FROM collection_files)
WHERE file_type = 'Submission Associated File'
GROUP BY collection_id
