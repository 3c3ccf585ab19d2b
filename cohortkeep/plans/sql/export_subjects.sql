SELECT * EXCLUDE (first_age_pos) FROM harmonized_subjects WHERE first_age_pos = 0
