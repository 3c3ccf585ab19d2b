SELECT response_id, guid, short_name, page, fetched_at, http_status, body
FROM current_guid_responses
WHERE short_name IN ('genomics_sample03', 'genomics_subject02', 'nichd_btb02')
