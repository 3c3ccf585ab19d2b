SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, short_name,
       count(*) AS n_responses, count(*) FILTER (coalesce(http_status, 400) >= 400) AS n_failed,
       count(*) FILTER (http_status < 400 AND json_valid(body) IS NOT true) AS n_malformed,
       (n_failed + n_malformed) / n_responses AS failure_rate
FROM (SELECT DISTINCT * FROM guid_responses)
GROUP BY hour_start, short_name
