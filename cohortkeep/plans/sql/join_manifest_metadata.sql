SELECT DISTINCT filename, m.md5 AS md5_x, m.size AS size_x, data_file, s.md5 AS md5_y,
       s.size AS size_y, file_format, datasetid, genomics_sample03_id, subjectkey,
       sample_id_original, brain_region, sex
FROM scan_checksum_manifests m LEFT JOIN join_samples_tissues s ON filename = data_file
