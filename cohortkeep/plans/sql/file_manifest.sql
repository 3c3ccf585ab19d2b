WITH annotated AS (
    SELECT DISTINCT f.* REPLACE (if(site = 'Marrowick', 'GR-7104', site) AS site), platform, assay,
           'Study' AS consortium
    FROM join_samples_tissues f LEFT JOIN normalize_experiments USING (experiment_id)
), hashed AS (
    SELECT *, split_part(data_file, '/', -1) AS basename,
           md5(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(data_file)) AS h,
           h[1:12] || '3' || h[14:16] || translate(h[17], '0123456789abcdef', repeat('89ab', 4))
               || h[18:] AS digits
    FROM annotated
)
SELECT if(count(*) OVER (PARTITION BY basename) = 1, basename,
          translate(base64(unhex(digits)), '+/=', '-_') || '_' || basename) AS file_name,
       * EXCLUDE (basename, h, digits)
FROM hashed
