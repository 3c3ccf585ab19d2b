WITH chosen AS (
    SELECT * FROM first_matching_manifest
    WHERE manifest_type != 'nichd_btb'
    QUALIFY row_number() OVER (
        PARTITION BY submission_id ORDER BY manifest_type = 'genomics_sample' DESC) = 1
)
SELECT DISTINCT submission_id, cells['subjectkey'] AS guid, manifest_type
FROM chosen JOIN template_data_rows USING (file_id)
WHERE guid IS NOT NULL
