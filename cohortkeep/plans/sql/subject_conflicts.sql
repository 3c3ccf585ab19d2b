SELECT subjectkey, field, count(*) AS n_values, string_agg(value, '|' ORDER BY value) AS all_values
FROM (
    SELECT DISTINCT subjectkey, unnest(['sex', 'race', 'src_subject_id']) AS field,
           unnest([sex, race, src_subject_id]) AS value
    FROM (SELECT * FROM normalize_subjects UNION ALL BY NAME SELECT * FROM normalize_tissues)
)
WHERE subjectkey IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
