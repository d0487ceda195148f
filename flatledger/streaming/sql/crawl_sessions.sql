WITH pauses AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER run) > 600000000 AS after_pause
    FROM (SELECT DISTINCT * FROM captures)
    WINDOW run AS (PARTITION BY search_id, crawl_date ORDER BY fetched_at)
),
sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY search_id, crawl_date ORDER BY fetched_at) AS nth
    FROM pauses
)
SELECT search_id, crawl_date, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS n_captures, count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed
FROM sessions
GROUP BY search_id, crawl_date, nth
