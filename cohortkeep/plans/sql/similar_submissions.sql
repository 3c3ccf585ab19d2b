WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY submission_id) AS n
    FROM (SELECT DISTINCT submission_id, lower(md5sum) AS md5 FROM associated_files WHERE size > 0)
    WHERE md5 IS NOT NULL
)
SELECT a.submission_id AS submission_a, b.submission_id AS submission_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.md5 = b.md5 AND a.submission_id < b.submission_id
GROUP BY submission_a, submission_b, a.n, b.n
HAVING jaccard >= 0.5
