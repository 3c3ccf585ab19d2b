WITH files AS (
    SELECT f.*, CASE
        WHEN regexp_full_match(bucket, 'Archive_(Pool|Central_[1-4])')
        THEN 's3://Study_Mirror/collection_' || collection_id || '/' || replace(
            object_key, 'archive_data/DataSubmissions',
            'submission_' || submission_id || '/archive_data/DataSubmissions')
        WHEN bucket IS NOT NULL THEN uri END AS location
    FROM file_references f JOIN current_records USING (response_id, age_pos, row_pos)
)
SELECT response_id, age_pos, row_pos, r.guid, short_name, collection_id, submission_id, r.datasetid,
       record_id, el['subjectkey'] AS subjectkey, el['src_subject_id'] AS src_subject_id,
       el['experiment_id'] AS experiment_id, el['sample_id_original'] AS sample_id_original,
       el['sample_id_biorepository'] AS sample_id_biorepository,
       el['sample_description'] AS sample_description, el['sample_amount'] AS sample_amount,
       el['site'] AS site, el['sex'] AS sex,
       coalesce(a.uri, el['data_file1']) AS data_file1, a.location AS data_file1_location,
       a.md5 AS data_file1_md5sum, a.size AS data_file1_size,
       coalesce(b.uri, el['data_file2']) AS data_file2, b.location AS data_file2_location,
       b.md5 AS data_file2_md5sum, b.size AS data_file2_size
FROM current_records r
LEFT JOIN (FROM files WHERE element_name = 'data_file1') a USING (response_id, age_pos, row_pos)
LEFT JOIN (FROM files WHERE element_name = 'data_file2') b USING (response_id, age_pos, row_pos)
