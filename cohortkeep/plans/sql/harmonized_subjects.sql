-- All distinct subject records, with the first age block that each occurs in.
SELECT first_age_pos, collection_id, el['genomics_subject02_id'] AS genomics_subject02_id,
       el['subjectkey'] AS subjectkey, el['src_subject_id'] AS src_subject_id,
       CASE coalesce(el['sex'], el['gender']) WHEN 'M' THEN 'male' WHEN 'F' THEN 'female'
            ELSE coalesce(el['sex'], el['gender']) END AS sex,
       el['race'] AS race, el['phenotype'] AS phenotype,
       el['sample_id_original'] AS subject_sample_id_original,
       el['biorepository'] AS subject_biorepository
FROM distinct_donor_records
WHERE short_name = 'genomics_subject02'
