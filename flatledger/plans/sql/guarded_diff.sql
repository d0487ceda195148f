WITH health AS {{snapshot_health}},
comparisons AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY search_id, feed ORDER BY snapshot_date) AS previous_date
    FROM health WHERE status = 'ok' QUALIFY previous_date IS NOT NULL
)
SELECT search_id, feed, snapshot_date, previous_date,
       (SELECT count(*) FROM health h
        WHERE h.search_id = c.search_id AND h.feed = c.feed AND h.status = 'collapsed'
          AND h.snapshot_date BETWEEN c.previous_date AND c.snapshot_date)::INTEGER AS n_skipped,
       id, change, price, link
FROM {{changes_of_comparisons}} c
