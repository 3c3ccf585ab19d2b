-- Subject and tissue records that differ in collection or in some element's value.
SELECT short_name, list_min(collections)::VARCHAR AS collection_id, min(age_pos) AS first_age_pos,
       map_from_entries(list_sort([e FOR e IN map_entries(el) IF e.value IS NOT NULL])) AS el
FROM current_records
WHERE short_name != 'genomics_sample03'
GROUP BY ALL
