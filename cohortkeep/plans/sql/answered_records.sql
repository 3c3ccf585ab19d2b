-- The records of all answered documents, with the elements that count and their linked IDs.
WITH blocks AS (
    SELECT * EXCLUDE (doc, ages), unnest(ages) AS block, generate_subscripts(ages, 1) - 1 AS age_pos
    FROM (SELECT *, from_json(doc -> 'age', '[{
        "value": "BIGINT",
        "dataStructureRow": [{
            "rowNumber": "BIGINT",
            "datasetId": "BIGINT",
            "links": {"link": [{"rel": "VARCHAR", "href": "VARCHAR"}]},
            "dataElement": [
                {"name": "VARCHAR", "value": "VARCHAR", "md5sum": "VARCHAR", "size": "VARCHAR"}]
        }]}]') AS ages FROM answered_documents)
), listed AS (
    SELECT * EXCLUDE (block), block.value AS age_value, unnest(block.dataStructureRow) AS r,
           generate_subscripts(block.dataStructureRow, 1) - 1 AS row_pos
    FROM blocks
), opened AS (
    SELECT *, coalesce(r.links.link, []) AS links, coalesce(r.dataElement, []) AS raw,
           [lower(e.name) FOR e IN raw] AS names,
           list_filter(raw, lambda e, i: e.name != ''
               AND NOT list_contains(names[i + 1:], lower(e.name))) AS counted
    FROM listed
)
SELECT response_id, age_pos::INTEGER AS age_pos, row_pos::INTEGER AS row_pos, guid, short_name,
       page,
       fetched_at, age_value, r.rowNumber AS source_row, r.datasetId::VARCHAR AS datasetid,
       len(raw) AS n_elements, len(links) AS n_links, links, counted,
       map([lower(e.name) FOR e IN counted], [e.value FOR e IN counted]) AS el,
       el[short_name || '_id'] AS record_id,
       list_sort(list_distinct([
           try_cast(regexp_extract(l.href, '^[^=]*=([0-9]{1,18})(=|$)', 1) AS BIGINT)
           FOR l IN links IF lower(l.rel) = 'collection'])) AS collections,
       list_sort(list_distinct([
           try_cast(regexp_extract(l.href, '^[^=]*=([0-9]{1,18})(=|$)', 1) AS BIGINT)
           FOR l IN links IF lower(l.rel) = 'experiment_id'])) AS experiments,
       list_sort(list_distinct([
           try_cast(regexp_extract(replace(
               regexp_extract(l.href, '^s3://Archive_(?:Pool|Central_[1-4])/([^/]*)', 1),
               'submission_', ''), '^[0-9]{1,18}$') AS BIGINT)
           FOR l IN links IF lower(l.rel) = 'data_file'])) AS submissions,
       coalesce(array_to_string(collections, ','), '') AS collection_id,
       coalesce(array_to_string(submissions, ','), '') AS submission_id
FROM opened
