SELECT guid, collection_id, submission_id, datasetid, record_id AS genomics_sample03_id,
       el['experiment_id'] AS experiment_id, el['subjectkey'] AS subjectkey,
       el['src_subject_id'] AS src_subject_id, el['sample_id_original'] AS sample_id_original,
       el['sample_id_biorepository'] AS sample_id_biorepository,
       el['sample_description'] AS sample_description, el['sample_amount'] AS sample_amount,
       el['data_code'] AS data_code, el['site'] AS site, el['organism'] AS organism,
       if(organism = 'Homo Sapiens', 'Human', organism) AS species, uri AS data_file,
       CASE el[element_name || '_type'] WHEN 'BAM' THEN 'bam' WHEN 'FASTQ' THEN 'fastq'
            WHEN 'bam_index' THEN 'bai' ELSE el[element_name || '_type'] END AS file_format,
       if(wrapped, md5sum, NULL) AS md5, if(wrapped, size, NULL) AS size
FROM current_elements
WHERE short_name = 'genomics_sample03' AND is_slot AND uri != 'nan'
