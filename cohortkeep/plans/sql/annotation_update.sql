SELECT entity_id, coalesce(f.grant_id, site) AS grant_id,
       (SELECT string_agg(l.name, '-' ORDER BY pos) FROM labs l
        WHERE l.grant_id IS NOT DISTINCT FROM coalesce(f.grant_id, site)) AS lab_group,
       coalesce(individual_id, subjectkey) AS individual_id,
       coalesce(specimen_id, sample_id_original) AS specimen_id, datasetid,
       (SELECT first(m.submission_id ORDER BY pos) FROM dataset_map m
        WHERE short_name = 'genomics_sample03' AND dataset_id IS NOT DISTINCT FROM datasetid)
           AS submission_id,
       'Archive' AS individual_id_source, 'Archive' AS specimen_id_source,
       'referenceBrain' AS study,
       'Human' AS species
FROM scan_catalog_table f
WHERE f.lab_group IS NULL AND coalesce(file_format, '') NOT IN ('bed', 'vcf')
