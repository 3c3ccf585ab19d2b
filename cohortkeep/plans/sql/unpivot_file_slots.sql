SELECT line_id, subjectkey, experiment_id, src_subject_id, sample_id_original, sample_description,
       organism, site, slot,
       if(starts_with(path, '<![CDATA['), regexp_replace(path[10:], '\]\]>$', ''), path) data_file,
       CASE declared WHEN 'BAM' THEN 'bam' WHEN 'FASTQ' THEN 'fastq' WHEN 'bam_index' THEN 'bai'
            ELSE declared END AS file_format,
       NULL::VARCHAR AS md5, NULL::BIGINT AS size,
       if(organism = 'Homo Sapiens', 'Human', organism) AS species
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS slot,
           unnest([data_file1, data_file2, data_file3, data_file4]) AS path,
           unnest([data_file1_type, data_file2_type, data_file3_type, data_file4_type]) AS declared
    FROM sample_sheet
)
WHERE data_file NOT IN ('', 'nan')
