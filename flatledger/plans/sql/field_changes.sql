WITH cells AS (
    SELECT search_id, feed, snapshot_date, previous_date, id, field, nullif(text, '') AS text
    FROM {{snapshot_listings}} UNPIVOT INCLUDE NULLS (text FOR field IN (
        price, area, price_per_m2, rooms, street, district, admin_area, city, province,
        floor, elevator, rent, title, link
    ))
)
SELECT search_id, feed, n.snapshot_date, id, field, n.previous_date, o.text AS old_value, n.text AS new_value
FROM cells n JOIN cells o USING (search_id, feed, id, field)
WHERE o.snapshot_date = n.previous_date AND o.text IS DISTINCT FROM n.text
