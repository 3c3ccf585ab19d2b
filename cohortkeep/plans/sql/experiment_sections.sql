-- The sections of each experiment's current, well-formed response.
SELECT * FROM (
    SELECT experiment_id, if(json_valid(body), body, NULL) -> '$.omicsOrFMRIOrEEG.sections' AS s
    FROM experiment_responses
    WHERE http_status < 400
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
WHERE json_type(s) = 'OBJECT'
