SELECT CASE grouping(feed, search_id) WHEN 0 THEN 'series' WHEN 1 THEN 'feed' ELSE 'date' END AS level,
       snapshot_date, feed, search_id,
       count(*) FILTER (change = 'Dodano') AS n_added,
       count(*) FILTER (change = 'Zakończono') AS n_ended,
       count(*) FILTER (change = 'Zmiana ceny') AS n_price_changes,
       count(*) FILTER (change = 'Zmiana ceny' AND price IS NULL) AS n_priceless
FROM {{snapshot_calendar}} LEFT JOIN {{diff_history}} USING (search_id, feed, snapshot_date)
WHERE ordinal > 1
GROUP BY snapshot_date, ROLLUP (feed, search_id)
