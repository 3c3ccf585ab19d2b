SELECT datasetid, count(*) AS n_records,
       count(*) FILTER (len(collections) > 1) AS n_multi_collection,
       count(*) FILTER (len(experiments) > 1) AS n_multi_experiment,
       count(*) FILTER (len(submissions) > 1) AS n_multi_submission,
       count(*) FILTER (len([l FOR l IN links IF lower(l.rel) = 'data_file' AND regexp_matches(
           l.href, '(?s)^s3://Archive_(Pool|Central_[1-4])/.') IS NOT true]) > 0) AS n_foreign
FROM current_records
GROUP BY datasetid
HAVING greatest(n_multi_collection, n_multi_experiment, n_multi_submission, n_foreign) > 0
