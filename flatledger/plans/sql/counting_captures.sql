-- The latest capture with html of each page.
SELECT * FROM captures WHERE html IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY search_id, crawl_date, kind, url, page_no ORDER BY fetched_at DESC, capture_id DESC
) = 1
