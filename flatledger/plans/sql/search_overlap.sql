WITH members AS (
    SELECT search_id, id, count(*) OVER (PARTITION BY search_id) AS n
    FROM {{snapshot_listings}} WHERE next_date IS NULL GROUP BY search_id, id
)
SELECT a.search_id AS search_a, b.search_id AS search_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.id = b.id AND a.search_id < b.search_id
GROUP BY a.search_id, b.search_id, a.n, b.n
