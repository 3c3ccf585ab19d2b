-- Every distinct, successful, well-formed response of a record type, current or not.
SELECT DISTINCT * EXCLUDE (body), body::JSON AS doc
FROM guid_responses
WHERE http_status < 400
  AND short_name IN ('genomics_sample03', 'genomics_subject02', 'nichd_btb02')
  AND json_valid(body) AND ltrim(body) LIKE '{%'
