WITH needed AS (
    SELECT DISTINCT guid,
           unnest(['genomics_sample03', 'genomics_subject02', 'nichd_btb02']) AS short_name
    FROM collection_guids
), attempts AS (
    SELECT guid, short_name, coalesce(page, 1) AS page, count(DISTINCT response_id) AS n_attempts,
           max(fetched_at) AS last_attempt_at
    FROM needed LEFT JOIN guid_responses USING (guid, short_name)
    GROUP BY ALL
)
SELECT guid, short_name, page,
       CASE WHEN n_attempts = 0 THEN 'never_requested'
            WHEN response_id IS NULL THEN 'failed' ELSE 'malformed' END AS reason,
       n_attempts, last_attempt_at
FROM attempts LEFT JOIN current_guid_responses USING (guid, short_name, page)
WHERE doc IS NULL
