-- The records of the current responses.
SELECT *
FROM answered_records
WHERE response_id IN (SELECT response_id FROM current_guid_responses)
