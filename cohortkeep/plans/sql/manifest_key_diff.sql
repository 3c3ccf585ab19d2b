SELECT DISTINCT nullif(key[1], '') AS subjectkey, nullif(key[2], '') AS experiment_id,
       nullif(key[3], '') AS src_subject_id, nullif(key[4], '') AS sample_id_original, side
FROM (
    SELECT key, 'submitted_only' AS side
    FROM keyed_submitted_samples ANTI JOIN keyed_current_samples USING (key)
    UNION ALL
    SELECT key, 'current_only'
    FROM keyed_current_samples ANTI JOIN keyed_submitted_samples USING (key)
)
