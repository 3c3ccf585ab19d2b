SELECT line_id, nullif(key[1], '') AS subjectkey, nullif(key[2], '') AS experiment_id,
       nullif(key[3], '') AS src_subject_id, nullif(key[4], '') AS sample_id_original,
       CASE WHEN key IN (SELECT key FROM keyed_current_samples) THEN 'current'
            WHEN key IN (SELECT key FROM keyed_submitted_samples) THEN 'submitted'
            ELSE 'planned' END AS stage
FROM (
    SELECT line_id, [coalesce(nullif(part, 'nan'), '')
                     FOR part IN [subjectkey, experiment_id, src_subject_id,
                         sample_id_original]] key
    FROM sample_sheet
)
