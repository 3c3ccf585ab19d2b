-- The latest version of every entity, with the annotations that count as a map.
SELECT *, map_from_entries(list_filter(annotations, lambda a, i: a.name IS NOT NULL
           AND NOT list_contains([b.name FOR b IN annotations[i + 1:]], a.name))) AS notes
FROM catalog_entities
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version_number DESC) = 1
