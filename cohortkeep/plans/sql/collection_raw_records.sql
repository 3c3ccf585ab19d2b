WITH raw AS (
    SELECT DISTINCT g.collection_id, map_from_entries(list_sort([
        e FOR e IN map_entries(el) IF e.value IS NOT NULL AND e.key != 'genomics_sample03_id']))
            AS el
    FROM current_records r
    JOIN collection_guids g
      ON g.guid = r.guid AND list_contains(r.collections::VARCHAR[], g.collection_id)
    WHERE short_name = 'genomics_sample03'
)
SELECT collection_id, el['subjectkey'] AS subjectkey, el['src_subject_id'] AS src_subject_id,
       el['experiment_id'] AS experiment_id, el['sample_id_original'] AS sample_id_original,
       el['sample_description'] AS sample_description, el['organism'] AS organism,
       el['site'] AS site,
       el['data_file1'] AS data_file1, el['data_file1_type'] AS data_file1_type,
       el['data_file2'] AS data_file2, el['data_file2_type'] AS data_file2_type
FROM raw
