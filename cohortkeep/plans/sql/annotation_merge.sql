SELECT entity_id, version_number, u.study IS NOT NULL AS updated,
       if(updated, u.grant_id, notes['grant']) AS grant_id,
       if(updated, u.lab_group, notes['group']) AS lab_group,
       if(updated, u.individual_id, notes['individualId']) AS individual_id,
       if(updated, u.specimen_id, notes['specimenId']) AS specimen_id,
       if(updated, u.submission_id, notes['submission_id']) AS submission_id,
       if(updated, u.study, notes['study']) AS study,
       if(updated, u.species, notes['species']) AS species,
       notes['site'] AS site, notes['datasetid'] AS datasetid
FROM file_view LEFT JOIN annotation_update u USING (entity_id)
