SELECT response_id, age_pos, row_pos, guid, short_name, page, age_value, source_row, datasetid,
       record_id, n_elements, n_links
FROM current_records
