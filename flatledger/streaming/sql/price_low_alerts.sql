WITH asked AS (
    SELECT search_id, id, snapshot_date, min(price) AS price
    FROM {{typed_listings}} WHERE id IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT n.*, min(e.price) AS previous_low
FROM asked n JOIN asked e ON e.search_id = n.search_id AND e.id = n.id AND e.snapshot_date < n.snapshot_date
GROUP BY n.search_id, n.id, n.snapshot_date, n.price
HAVING n.price < min(e.price)
