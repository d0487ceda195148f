WITH listings AS {{typed_snapshot_listings}}
SELECT search_id, feed, n.snapshot_date, id, n.previous_date, o.price AS old_price, n.price AS new_price,
       (n.price - o.price)::DECIMAL(14, 2) AS difference,
       n.price / nullif(o.price, 0) AS ratio,
       (row_number() OVER (
           PARTITION BY search_id, feed, n.snapshot_date ORDER BY n.price - o.price, id
       ))::INTEGER AS move_rank,
       n.link
FROM listings n JOIN listings o USING (search_id, feed, id)
WHERE o.snapshot_date = n.previous_date AND o.price <> n.price
