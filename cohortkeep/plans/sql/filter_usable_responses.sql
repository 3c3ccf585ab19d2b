SELECT response_id, guid, short_name, page,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
            WHEN body IS NULL OR NOT json_valid(body) OR ltrim(body) NOT LIKE '{%' THEN 'malformed'
            WHEN coalesce(json_array_length(body, '$.age'), 0) = 0 THEN 'empty'
            ELSE 'usable' END AS verdict,
       response_id IN (SELECT response_id FROM current_guid_responses) AS is_current, n_landed
FROM (SELECT *, count(*) AS n_landed FROM guid_responses GROUP BY ALL)
WHERE short_name IN ('genomics_sample03', 'genomics_subject02', 'nichd_btb02')
