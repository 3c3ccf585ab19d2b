WITH known AS (
    SELECT DISTINCT subjectkey, sample_id_original AS candidate FROM normalize_tissues
), unmatched AS (
    SELECT el['subjectkey'] AS subjectkey, el['sample_id_biorepository'] AS id
    FROM current_records
    WHERE short_name = 'genomics_sample03' AND subjectkey IS NOT NULL AND id IS NOT NULL
    EXCEPT
    SELECT * FROM known
), measured AS (
    -- levenshtein counts bytes, so each pair is first spelled in an alphabet of single bytes.
    SELECT *, array_to_string(list_distinct(string_split(lower(id || candidate), '')), '')
           AS letters,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS bytes,
           levenshtein(translate(lower(id), letters, bytes),
                       translate(lower(candidate), letters, bytes)) AS distance
    FROM unmatched JOIN known USING (subjectkey)
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY subjectkey, id)
)
SELECT subjectkey, id AS sample_id_biorepository, min(candidate) AS suggested_id,
       min(distance)::INTEGER AS distance, count(candidate) AS n_tied
FROM unmatched LEFT JOIN measured USING (subjectkey, id)
GROUP BY subjectkey, id
