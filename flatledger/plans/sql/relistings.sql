WITH listings AS (SELECT *, regexp_extract(link, '/([^/]*)-ID[^/]*$', 1) AS slug FROM {{snapshot_listings}}),
usable AS (SELECT * FROM listings WHERE slug <> '' AND price IS NOT NULL),
gone AS (
    SELECT search_id, feed, next_date AS snapshot_date, slug, price, id AS old_id,
           row_number() OVER (PARTITION BY search_id, feed, next_date, slug, price ORDER BY id) AS nth
    FROM usable u
    WHERE NOT EXISTS (
        SELECT 1 FROM listings l
        WHERE l.search_id = u.search_id AND l.feed = u.feed AND l.id = u.id AND l.snapshot_date = u.next_date
    )
),
fresh AS (
    SELECT search_id, feed, snapshot_date, slug, price, id AS new_id,
           row_number() OVER (PARTITION BY search_id, feed, snapshot_date, slug, price ORDER BY id) AS nth
    FROM usable u
    WHERE NOT EXISTS (
        SELECT 1 FROM listings l
        WHERE l.search_id = u.search_id AND l.feed = u.feed AND l.id = u.id AND l.snapshot_date = u.previous_date
    )
)
SELECT search_id, feed, snapshot_date, new_id, old_id, slug, price
FROM gone JOIN fresh USING (search_id, feed, snapshot_date, slug, price, nth)
