WITH sized AS (SELECT *, count(*) OVER (PARTITION BY collection_id) AS n FROM collection_guids)
SELECT a.collection_id AS collection_a, b.collection_id AS collection_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.guid = b.guid AND a.collection_id < b.collection_id
GROUP BY collection_a, collection_b, a.n, b.n
