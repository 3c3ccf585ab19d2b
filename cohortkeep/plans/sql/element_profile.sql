WITH counted AS (
    SELECT short_name, element_name, nullif(nullif(value, ''), 'nan') AS filled,
           count(filled) OVER (PARTITION BY short_name, element_name, filled) AS n
    FROM current_elements
)
SELECT short_name, element_name, count(*) AS n_records, count(filled) AS n_filled,
       count(DISTINCT filled) AS n_distinct, max(length(filled))::INTEGER AS max_length,
       first(filled ORDER BY n DESC, filled) AS top_value
FROM counted
GROUP BY ALL
