SELECT entity_id, version_number, parent_id, name, md5, handle_id, notes['datasetid'] AS datasetid,
       notes['fileFormat'] AS file_format, notes['group'] AS lab_group, notes['grant'] AS grant_id,
       notes['site'] AS site, notes['individualId'] AS individual_id,
       notes['subjectkey'] AS subjectkey, notes['specimenId'] AS specimen_id,
       notes['sample_id_original'] AS sample_id_original
FROM file_view
