SELECT * EXCLUDE (first_age_pos)
FROM harmonized_subjects
WHERE genomics_subject02_id IS DISTINCT FROM '92027'
