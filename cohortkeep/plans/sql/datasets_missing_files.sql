WITH slots AS (
    SELECT DISTINCT guid, short_name, element_name FROM current_elements WHERE is_slot
)
SELECT datasetid, count(DISTINCT (response_id, age_pos, row_pos)) AS n_records,
       count(*) AS n_empty_slots
FROM current_records JOIN slots USING (guid, short_name)
WHERE short_name = 'genomics_sample03' AND el[element_name] IS NULL
GROUP BY datasetid
