WITH lines AS (
    SELECT experiment_id, if(subjectkey IS DISTINCT FROM 'GUID_REFERENCE01'
        AND sample_id_original NOT IN ('', 'nan'), sample_id_original, NULL) AS label
    FROM sample_sheet
    WHERE experiment_id NOT IN ('', 'nan')
)
SELECT experiment_id, false AS is_total, label, count(*) AS n
FROM lines WHERE label IS NOT NULL GROUP BY experiment_id, label
UNION ALL
SELECT experiment_id, true, 'Total Unique', count(DISTINCT label) FROM lines GROUP BY experiment_id
