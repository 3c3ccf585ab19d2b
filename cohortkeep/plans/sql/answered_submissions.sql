-- The submission objects of every distinct, successful, well-formed response.
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key, page
                                 ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current,
           if(json_valid(body), body, NULL)::JSON AS doc,
           if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS objects
    FROM (SELECT DISTINCT * FROM submission_responses WHERE http_status < 400)
)
SELECT response_id, endpoint, fetched_at, is_current, object_pos,
       o ->> '$.collection.id' AS collection_id, o ->> '$.collection.title' AS collection_title,
       o ->> 'submission_id' AS submission_id, o ->> 'submission_status' AS submission_status,
       o ->> 'dataset_title' AS dataset_title,
       [try_strptime(regexp_extract(d, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[-+]\d{4}$'),
                     '%Y-%m-%dT%H:%M:%S.%g%z')
        FOR d IN [o ->> 'dataset_created_date', o ->> 'dataset_modified_date']] AS dates
FROM (SELECT *, unnest(objects) AS o, generate_subscripts(objects, 1) AS object_pos FROM answers)
WHERE json_type(o) = 'OBJECT'
