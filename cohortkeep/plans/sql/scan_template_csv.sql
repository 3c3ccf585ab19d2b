SELECT file_id, row_no, unnest(map_keys(cells)) AS column_name, submission_id, template_name,
       template_version, unnest(map_values(cells)) AS cell
FROM template_data_rows JOIN template_heads USING (file_id) JOIN listed_files USING (file_id)
