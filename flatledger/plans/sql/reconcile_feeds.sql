WITH dates AS (
    SELECT search_id, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY search_id ORDER BY snapshot_date) AS previous_date
    FROM snapshot_manifest GROUP BY search_id, snapshot_date HAVING count(DISTINCT feed) = 2
    QUALIFY previous_date IS NOT NULL
),
merged AS (
    SELECT search_id, snapshot_date AS listed_on, id, price, link,
           if(count(*) OVER advert = 2, 'both', feed) AS feeds
    FROM {{snapshot_listings}}
    WINDOW advert AS (PARTITION BY search_id, snapshot_date, id)
    QUALIFY row_number() OVER (advert ORDER BY price IS NULL, feed DESC) = 1
),
new_rows AS (SELECT * FROM dates JOIN merged USING (search_id) WHERE listed_on = snapshot_date),
old_rows AS (SELECT * FROM dates JOIN merged USING (search_id) WHERE listed_on = previous_date)
SELECT search_id, snapshot_date, id, previous_date,
       CASE WHEN n.price IS NULL AND o.price IS NOT NULL THEN 'Zakończono'
            WHEN o.price IS NULL AND n.price IS NOT NULL THEN 'Dodano'
            ELSE 'Zmiana ceny' END AS change,
       if(change = 'Zakończono', o.price, n.price) AS price,
       if(change = 'Zakończono', o.link, n.link) AS link,
       o.feeds AS old_feeds, n.feeds AS new_feeds
FROM new_rows n FULL JOIN old_rows o USING (search_id, snapshot_date, previous_date, id)
WHERE coalesce(n.price <> o.price, true)
