WITH entries AS (
    SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) - 1 AS entry_pos
    FROM (SELECT *, json_extract(doc, '$.dataStructures[*]') AS listed FROM current_guid_responses)
    WHERE short_name = 'summary'
)
SELECT response_id, entry_pos::INTEGER AS entry_pos, guid,
       if(json_type(entry, '$.shortName') = 'VARCHAR', entry ->> '$.shortName',
           NULL) structure_name,
       try_cast(regexp_extract(entry ->> '$.rowCount', '^[0-9]{1,18}$') AS BIGINT) AS row_count,
       if(json_type(doc, '$.consent.level') = 'VARCHAR', doc ->> '$.consent.level', NULL)
           AS consent_level
FROM entries
