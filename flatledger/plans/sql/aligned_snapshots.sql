WITH comparisons AS (
    SELECT search_id, feed, snapshot_date, previous_date FROM {{snapshot_calendar}}
    WHERE next_date IS NULL AND previous_date IS NOT NULL
),
listings AS (
    SELECT c.*, nullif(regexp_replace(id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS id,
           stored.snapshot_date AS listed_on, stored.* EXCLUDE (search_id, feed, snapshot_date, id)
    FROM listing_snapshots stored
    JOIN comparisons c USING (search_id, feed)
)
SELECT search_id, feed, snapshot_date, previous_date, id,
       COLUMNS(n.* EXCLUDE (search_id, feed, snapshot_date, previous_date, id, listed_on)) AS "\0_new",
       COLUMNS(o.* EXCLUDE (search_id, feed, snapshot_date, previous_date, id, listed_on)) AS "\0_old"
FROM (SELECT * FROM listings WHERE listed_on = snapshot_date) n
FULL JOIN (SELECT * FROM listings WHERE listed_on = previous_date) o
    USING (search_id, feed, snapshot_date, previous_date, id)
