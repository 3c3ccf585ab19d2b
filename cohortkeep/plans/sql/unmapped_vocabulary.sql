SELECT field, term, count(*) AS n_rows
FROM (
    SELECT 'file_format' AS field, file_format AS term FROM normalize_samples
    WHERE file_format NOT IN ('bam', 'fastq', 'bai')
    UNION ALL
    SELECT 'species', species FROM normalize_samples WHERE species != 'Human'
    UNION ALL
    SELECT 'sex', sex FROM normalize_subjects WHERE sex NOT IN ('male', 'female')
    UNION ALL
    SELECT 'platform', platform FROM normalize_experiments
    WHERE platform NOT IN ('NextSeq500', 'HiSeq2500', 'HiSeq4000', 'MiSeq', 'HiSeqX', 'BionanoIrys',
                           'HiSeq2500,NextSeq500', 'HiSeq4000,MiSeq')
    UNION ALL
    SELECT 'assay', assay FROM normalize_experiments
    WHERE assay NOT IN ('wholeGenomeSeq', 'exomeSeq', 'wholeGenomeOpticalImaging',
        'targetedSequencing')
)
GROUP BY ALL
