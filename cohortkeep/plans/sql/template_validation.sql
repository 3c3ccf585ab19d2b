WITH counted AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (n_cells != len(header)) AS ragged
    FROM template_data_rows JOIN template_heads USING (file_id)
    GROUP BY file_id
), checked AS (
    SELECT *, [name FOR name IN if(template_name = 'genomics_sample',
                   ['experiment_id', 'sample_id_original', 'src_subject_id', 'subjectkey'],
                   ['subjectkey'])
               IF NOT list_contains(coalesce(header, []), name)] AS absent
    FROM template_files LEFT JOIN template_heads USING (file_id) LEFT JOIN counted USING (file_id)
)
SELECT file_id, submission_id, template_name,
       CASE WHEN content IS NULL THEN 'no_content' WHEN text IS NULL THEN 'not_utf8'
            WHEN coalesce(template_name, '')
                NOT IN ('genomics_sample', 'genomics_subject', 'nichd_btb')
                THEN 'unknown_template'
            WHEN len(absent) > 0 THEN 'missing_columns' WHEN n IS NULL THEN 'no_rows'
            ELSE 'ok' END AS verdict,
       if(verdict = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_columns,
       if(text IS NULL, NULL, coalesce(n, 0)) AS n_rows,
       if(text IS NULL, NULL, coalesce(ragged, 0)) AS n_ragged
FROM checked
