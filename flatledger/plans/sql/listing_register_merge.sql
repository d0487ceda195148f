SELECT search_id, feed, l.id,
       min(snapshot_date) OVER advert AS first_seen, snapshot_date AS last_seen,
       count(*) OVER advert AS n_snapshots, next_date IS NULL AS active,
       stored.price, stored.title, stored.link
FROM {{snapshot_listings}} l JOIN listing_snapshots stored USING (search_id, feed, snapshot_date, line_no)
WINDOW advert AS (PARTITION BY search_id, feed, l.id)
QUALIFY snapshot_date = max(snapshot_date) OVER advert
