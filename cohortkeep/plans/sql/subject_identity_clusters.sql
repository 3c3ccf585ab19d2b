WITH RECURSIVE patients AS (
    SELECT DISTINCT guid, el['biorepository'] AS bank, el['patient_id_biorepository'] AS patient
    FROM current_records
    WHERE short_name = 'genomics_subject02' AND bank NOT IN ('', 'nan')
        AND patient NOT IN ('', 'nan')
), links AS (
    SELECT guid AS a, successor AS b FROM guid_successors
    UNION SELECT successor, guid FROM guid_successors
    UNION SELECT x.guid, y.guid FROM patients x JOIN patients y USING (bank, patient)
), reach AS (
    SELECT guid, guid AS other FROM (SELECT guid FROM guid_responses UNION SELECT a FROM links)
    UNION
    SELECT guid, b FROM reach JOIN links ON a = other
)
SELECT guid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY guid
