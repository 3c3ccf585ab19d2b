SELECT subjectkey, count(DISTINCT data_file) AS n_files,
       count(DISTINCT sample_id_original) AS n_samples, count(DISTINCT brain_region) AS n_regions,
       count(DISTINCT data_file) FILTER (assay = 'wholeGenomeSeq') AS n_genome,
       count(DISTINCT data_file) FILTER (assay = 'exomeSeq') AS n_exome,
       count(DISTINCT data_file) FILTER (assay = 'wholeGenomeOpticalImaging') AS n_optical,
       count(DISTINCT data_file) FILTER (assay = 'targetedSequencing') AS n_targeted,
       count(DISTINCT data_file) FILTER (coalesce(assay, '') NOT IN (
           'wholeGenomeSeq', 'exomeSeq', 'wholeGenomeOpticalImaging', 'targetedSequencing'))
               AS n_other
FROM file_manifest
WHERE subjectkey IS NOT NULL
GROUP BY subjectkey
