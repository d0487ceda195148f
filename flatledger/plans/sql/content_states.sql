-- What becomes of each distinct html when every search keeps its two latest runs.
WITH attempts AS (SELECT * FROM captures UNION BY NAME SELECT * FROM redesign_captures),
placed AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY search_id ORDER BY crawl_date DESC) <= 2 AS stays,
           row_number() OVER (
               PARTITION BY search_id, crawl_date, kind, url, page_no
               ORDER BY html IS NULL, fetched_at DESC, capture_id DESC
           ) = 1 AS counts
    FROM attempts
)
SELECT sha256(html) AS html_sha256, strlen(html) AS n_bytes, count(DISTINCT capture_id) AS n_captures,
       count(*) FILTER (counts AND stays) AS n_pages,
       CASE WHEN n_pages > 0 THEN 'kept' WHEN bool_or(counts) THEN 'expired' ELSE 'superseded' END AS state
FROM placed WHERE html IS NOT NULL GROUP BY html
