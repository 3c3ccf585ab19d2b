SELECT collection_id, el['nichd_btb02_id'] AS nichd_btb02_id, el['subjectkey'] AS subjectkey,
       el['src_subject_id'] AS src_subject_id,
       CASE el['sex'] WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE el['sex'] END AS sex,
       el['race'] AS race, el['sample_id_original'] AS sample_id_original,
       el['brain_region'] AS brain_region, el['pmi'] AS pmi
FROM distinct_donor_records
WHERE short_name = 'nichd_btb02'
