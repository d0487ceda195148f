SELECT stored.*
FROM listing_snapshots stored JOIN {{typed_listings}} typed USING (search_id, feed, snapshot_date, line_no)
WHERE typed.price <= 355553 AND typed.province = 'źrelańskie' AND typed.city = 'Źrelogród'
