-- One row per type that a line of the sample sheet declares.
SELECT * FROM (
    SELECT *, unnest([data_file1_type, data_file2_type, data_file3_type, data_file4_type])
               AS data_file_type
    FROM sample_sheet
)
WHERE data_file_type NOT IN ('', 'nan')
