-- The name, version and header of each readable data file that is not empty.
SELECT file_id, max(cell) FILTER (record_no = 1 AND column_no = 1) AS template_name,
       max(cell) FILTER (record_no = 1 AND column_no = 2) AS template_version,
       list(cell) FILTER (record_no = 2) AS header
FROM template_cells
GROUP BY file_id
