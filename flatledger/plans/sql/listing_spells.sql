WITH stretches AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY search_id, feed, id ORDER BY ordinal) AS stretch
    FROM {{typed_snapshot_listings}}
)
SELECT search_id, feed, id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       last(next_date ORDER BY ordinal) AS ended_on, count(*) AS n_snapshots,
       (coalesce(ended_on, last_date) - first_date)::INTEGER AS days, min(ordinal) = 1 AS from_start,
       first(price ORDER BY ordinal) AS first_price, last(price ORDER BY ordinal) AS last_price
FROM stretches
GROUP BY search_id, feed, id, stretch
