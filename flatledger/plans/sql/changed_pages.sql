WITH runs AS (
    SELECT search_id, list(DISTINCT crawl_date ORDER BY crawl_date DESC) AS dates
    FROM captures GROUP BY search_id HAVING len(dates) > 1
),
adverts AS (
    SELECT * FROM {{counting_captures}} JOIN runs USING (search_id) WHERE kind IN ('offer', 'unit') AND page_no = 1
)
SELECT search_id, kind, url, dates[1] AS crawl_date, dates[2] AS previous_date,
       CASE WHEN o.html IS NULL THEN 'new' WHEN n.html IS NULL THEN 'gone'
            WHEN n.html = o.html THEN 'same' ELSE 'changed' END AS state
FROM (SELECT * FROM adverts WHERE crawl_date = dates[1]) n
FULL JOIN (SELECT * FROM adverts WHERE crawl_date = dates[2]) o USING (search_id, kind, url, dates)
