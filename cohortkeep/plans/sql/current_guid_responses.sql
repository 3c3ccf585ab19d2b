-- Each GUID request's newest successful response, with its body as JSON if that is an object.
SELECT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN body::JSON END AS doc
FROM guid_responses
WHERE http_status < 400
QUALIFY row_number() OVER (
    PARTITION BY guid, short_name, page ORDER BY fetched_at DESC, response_id DESC) = 1
