WITH steps AS (
    SELECT response_id, guid, short_name, fetched_at, lag(response_id) OVER (
        PARTITION BY guid, short_name, page ORDER BY fetched_at, response_id) AS previous_id
    FROM answered_documents
    QUALIFY previous_id IS NOT NULL
), known AS (
    SELECT response_id AS id, record_id, el
    FROM answered_records
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, record_id ORDER BY age_pos DESC, row_pos DESC) = 1
), pairs AS (
    FROM (SELECT response_id, record_id, el AS was FROM steps JOIN known ON id = previous_id)
    FULL JOIN (SELECT response_id, record_id, el AS now FROM steps JOIN known ON id = response_id)
    USING (response_id, record_id)
), compared AS (
    SELECT *, CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           unnest(if(was IS NULL OR now IS NULL, [''],
               list_distinct(map_keys(was) || map_keys(now)))) AS element_name
    FROM pairs
)
SELECT response_id, record_id, element_name, guid, short_name, fetched_at, change_type,
       was[element_name] AS old_value, now[element_name] AS new_value
FROM compared JOIN steps USING (response_id)
WHERE change_type != 'changed' OR old_value IS DISTINCT FROM new_value
