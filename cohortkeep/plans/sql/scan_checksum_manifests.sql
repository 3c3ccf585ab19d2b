WITH lines AS (
    SELECT uri, string_split(unnest(listed), chr(9)) AS fields, generate_subscripts(listed, 1) AS n
    FROM (SELECT uri, regexp_split_to_array(text, '\r?\n') AS listed FROM object_texts)
    WHERE starts_with(uri, 's3://Study_Mirror/') AND contains(uri, '.manifest')
)
SELECT uri AS manifest_uri, n AS line_no,
       regexp_replace(uri, '[^/]*$', '') || fields[1] AS filename,
       nullif(fields[2], '') AS md5,
       try_cast(regexp_extract(fields[3], '^[0-9]{1,18}$') AS BIGINT) AS size
FROM lines
WHERE len(fields) = 3
