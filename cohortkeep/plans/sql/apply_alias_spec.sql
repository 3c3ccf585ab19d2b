SELECT line_id, slot, subjectkey, sample_id_original,
       if(organism = 'Homo Sapiens', 'human', organism) AS species, filename,
       if(declared IN ('BAM', 'FASTQ'), lower(declared), declared) AS file_format
FROM (
    SELECT *, unnest([1, 2]) AS slot, unnest([data_file1, data_file2]) AS filename,
           unnest([data_file1_type, data_file2_type]) AS declared
    FROM sample_sheet
)
WHERE filename NOT IN ('', 'nan')
