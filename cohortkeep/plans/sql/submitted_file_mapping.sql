WITH mentions AS (
    SELECT * FROM (
        SELECT submission_id, file_id AS sheet_file_id, row_no, cells,
               unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS local_path
        FROM template_data_rows JOIN template_files USING (file_id)
        WHERE contains(text, 'genomics_sample')
    )
    WHERE regexp_full_match(column_name, 'data_file[0-9]+') AND local_path != 'nan'
), pairs AS (
    SELECT sheet_file_id, row_no, column_name, file_id
    FROM mentions JOIN associated_files USING (submission_id)
    WHERE file_remote_path = local_path OR ends_with(file_remote_path, '/' || local_path)
)
SELECT coalesce(m.submission_id, f.submission_id) AS submission_id, sheet_file_id, row_no,
       column_name, local_path, cells[column_name || '_type'] AS declared_type,
       cells['subjectkey'] AS subjectkey, cells['experiment_id'] AS experiment_id,
       cells['sample_id_original'] AS sample_id_original, file_id, file_remote_path, md5sum, size,
       CASE WHEN sheet_file_id IS NULL THEN 'not_described'
            WHEN file_id IS NULL THEN 'not_uploaded'
            WHEN count(*) OVER (PARTITION BY sheet_file_id, row_no, column_name) = 1 THEN 'matched'
            ELSE 'ambiguous' END AS verdict
FROM mentions m
LEFT JOIN pairs USING (sheet_file_id, row_no, column_name)
FULL JOIN associated_files f USING (file_id)
