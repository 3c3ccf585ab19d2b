WITH linked AS (
    SELECT datasetid, id::VARCHAR AS submission_id, count(*) AS n
    FROM (SELECT datasetid, short_name, unnest(submissions) AS id FROM current_records)
    WHERE short_name = 'genomics_sample03'
    GROUP BY ALL
), mapped AS (
    SELECT dataset_id AS datasetid, submission_id, count(*) AS n
    FROM dataset_map
    WHERE short_name = 'genomics_sample03'
    GROUP BY ALL
)
SELECT datasetid, submission_id, coalesce(linked.n, 0) AS n_records,
       coalesce(mapped.n, 0) AS n_map_rows,
       CASE WHEN n_map_rows = 0 THEN 'not_in_map' WHEN n_records = 0 THEN 'no_records'
            ELSE 'ok' END AS verdict
FROM linked FULL JOIN mapped USING (datasetid, submission_id)
WHERE datasetid IS NOT NULL AND submission_id IS NOT NULL
