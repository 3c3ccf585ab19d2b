WITH sightings AS (
    SELECT submission_id, response_id, fetched_at, arg_max(submission_status, object_pos) AS status,
           lag(status) OVER (PARTITION BY submission_id ORDER BY fetched_at, response_id) AS before
    FROM answered_submissions
    WHERE submission_id IS NOT NULL AND submission_status IS NOT NULL
    GROUP BY submission_id, response_id, fetched_at
)
SELECT submission_id, last(status ORDER BY fetched_at, response_id) AS latest_status,
       count(*) AS n_sightings, count(*) FILTER (status != before) AS n_changes,
       min(fetched_at) FILTER (status = 'Upload Completed') AS first_completed_at
FROM sightings
GROUP BY submission_id
