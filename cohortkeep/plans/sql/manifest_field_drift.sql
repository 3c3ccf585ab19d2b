WITH compared AS (
    SELECT s.collection_id, s.submission_id, row_no,
           unnest(['sample_description', 'sample_amount', 'sample_id_biorepository', 'site']) field,
           unnest([s.sample_description, s.sample_amount, s.sample_id_biorepository, s.site]) was,
           unnest([c.sample_description, c.sample_amount, c.sample_id_biorepository, c.site]) now
    FROM keyed_submitted_samples s JOIN keyed_current_samples c USING (key)
), cleaned AS (
    SELECT * REPLACE (nullif(nullif(was, ''), 'nan') AS was, nullif(nullif(now, ''), 'nan') AS now)
    FROM compared
)
SELECT collection_id, submission_id, row_no, field, was AS submitted_value,
       min(now) AS current_value
FROM cleaned
GROUP BY ALL
HAVING bool_and(was IS DISTINCT FROM now)
