WITH compared AS (
    SELECT entity_id, notes,
           unnest(['subjectkey', 'sample_id_original', 'experiment_id', 'site']) AS field,
           unnest([subjectkey, sample_id_original, experiment_id, site]) AS value
    FROM file_view f
    JOIN normalize_samples s ON lower(f.md5) = lower(s.md5) AND notes['datasetid'] = s.datasetid
)
SELECT entity_id, field, notes[field] AS catalog_value, min(value) AS archive_value
FROM compared
GROUP BY ALL
HAVING count(DISTINCT value) = 1 AND catalog_value IS DISTINCT FROM archive_value
