-- Every cell of every readable data file, with the number of its record and of its column.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS n
    FROM (
        SELECT file_id, regexp_extract_all(text || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS found
        FROM template_files
    )
), placed AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY file_id ORDER BY n
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM placed QUALIFY count(*) OVER (PARTITION BY file_id, line) > 1 OR raw != ''
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) AS record_no,
       row_number() OVER (PARTITION BY file_id, line ORDER BY n) AS column_no,
       nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '') AS cell
FROM filled
