SELECT response_id, age_pos, row_pos, element_name, guid, datasetid, uri,
       nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket,
       nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key,
       md5sum AS md5, size
FROM current_elements
WHERE wrapped AND starts_with(element_name, 'data_file')
