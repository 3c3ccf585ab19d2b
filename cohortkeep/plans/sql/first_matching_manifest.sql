SELECT submission_id, manifest_type, file_id, file_remote_path, count(*) OVER same AS n_candidates
FROM (
    SELECT *, unnest(['genomics_sample', 'genomics_subject', 'nichd_btb']) AS manifest_type
    FROM template_files
)
WHERE contains(text, manifest_type)
WINDOW same AS (PARTITION BY submission_id, manifest_type)
QUALIFY row_number() OVER (same ORDER BY file_pos, file_id) = 1
