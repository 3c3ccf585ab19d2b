-- Each data row of each readable data file, with its filled cells as a map from their headers.
WITH headers AS (
    SELECT file_id, cell AS column_name, min(column_no) AS column_no
    FROM template_cells
    WHERE record_no = 2 AND cell IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, record_no - 2 AS row_no, count(*) AS n_cells,
       map_from_entries(list((column_name, cell))
           FILTER (column_name IS NOT NULL AND cell IS NOT NULL)) AS cells
FROM template_cells LEFT JOIN headers USING (file_id, column_no)
WHERE record_no > 2
GROUP BY file_id, record_no
