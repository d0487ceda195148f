-- The changes for each row of a table named comparisons, by pairing the rows of its two snapshots.
WITH stored AS {{keyed_rows}},
new_rows AS (
    SELECT c.search_id, c.feed, c.snapshot_date, c.previous_date, id, price, link
    FROM comparisons c JOIN stored USING (search_id, feed, snapshot_date)
),
old_rows AS (
    SELECT c.search_id, c.feed, c.snapshot_date, c.previous_date, id, price, link
    FROM comparisons c
    JOIN stored s ON s.search_id = c.search_id AND s.feed = c.feed AND s.snapshot_date = c.previous_date
)
SELECT search_id, feed, snapshot_date, previous_date, id,
       CASE WHEN n.price IS NULL AND o.price IS NOT NULL THEN 'Zakończono'
            WHEN o.price IS NULL AND n.price IS NOT NULL THEN 'Dodano'
            ELSE 'Zmiana ceny' END AS change,
       if(change = 'Zakończono', o.price, n.price) AS price,
       if(change = 'Zakończono', o.link, n.link) AS link
FROM new_rows n FULL JOIN old_rows o USING (search_id, feed, snapshot_date, previous_date, id)
WHERE coalesce(n.price <> o.price, true)
