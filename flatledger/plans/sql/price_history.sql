WITH stretches AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY search_id, feed, id, price ORDER BY ordinal) AS stretch
    FROM {{snapshot_listings}}
)
SELECT search_id, feed, id,
       (row_number() OVER (PARTITION BY search_id, feed, id ORDER BY min(snapshot_date)))::INTEGER AS version,
       price, min(snapshot_date) AS valid_from, last(next_date ORDER BY ordinal) AS valid_to,
       count(*) AS n_snapshots
FROM stretches
GROUP BY search_id, feed, id, price, stretch
