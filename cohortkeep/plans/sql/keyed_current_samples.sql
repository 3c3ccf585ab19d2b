-- The current sample records with their key, in which every missing value is an empty text.
SELECT *, [coalesce(nullif(part, 'nan'), '')
           FOR part IN [subjectkey, experiment_id, src_subject_id, sample_id_original]] AS key
FROM collection_current_records
WHERE short_name = 'genomics_sample03'
