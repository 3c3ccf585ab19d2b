SELECT guid, short_name, page, doc ->> 'currentGUID' AS current_guid,
       len(json_extract(doc, '$.age[*]')) AS n_ages,
       len(json_extract(doc, '$.age[*].dataStructureRow[*]')) AS n_records,
       len(json_extract(doc, '$.age[*].dataStructureRow[*].dataElement[*]')) AS n_elements,
       replace(replace(body, chr(10), ''), chr(13), '') AS document
FROM current_guid_responses
WHERE doc IS NOT NULL AND short_name IN ('genomics_sample03', 'genomics_subject02')
