WITH RECURSIVE walks AS (
    SELECT DISTINCT guid, guid AS reached, [guid] AS seen, false AS looped FROM guid_responses
    UNION ALL
    SELECT w.guid, successor, list_append(seen, successor), list_contains(seen, successor)
    FROM walks w JOIN guid_successors s ON s.guid = reached
    WHERE NOT looped
)
SELECT guid, if(looped, NULL, reached) AS final_guid,
       if(looped, NULL, len(seen) - 1)::INTEGER AS hops,
       CASE WHEN looped THEN 'cycle' WHEN hops = 0 THEN 'current' ELSE 'retired' END AS status
FROM walks
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY guid)
