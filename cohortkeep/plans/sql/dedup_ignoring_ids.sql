WITH contents AS (
    SELECT response_id, age_pos, row_pos,
           list([element_name, value, if(is_slot AND wrapped, md5sum, NULL),
                 if(is_slot AND wrapped, size_text, NULL)] ORDER BY element_name) AS content
    FROM current_elements
    WHERE value IS NOT NULL AND element_name != short_name || '_id'
    GROUP BY ALL
)
SELECT response_id, age_pos, row_pos, guid, short_name, datasetid, record_id,
       count(*) OVER copies AS n_copies
FROM current_records LEFT JOIN contents USING (response_id, age_pos, row_pos)
WINDOW copies AS (PARTITION BY guid, short_name, datasetid, collection_id, submission_id, content)
QUALIFY row_number() OVER (copies ORDER BY page, age_pos, row_pos) = 1
