-- Each retired GUID with the one that its latest document names.
SELECT guid, first(doc ->> 'currentGUID' ORDER BY fetched_at DESC, response_id DESC) AS successor
FROM current_guid_responses
WHERE short_name IN ('genomics_sample03', 'genomics_subject02', 'nichd_btb02')
  AND (doc ->> 'currentGUID') IS NOT NULL
GROUP BY guid
HAVING successor != guid
