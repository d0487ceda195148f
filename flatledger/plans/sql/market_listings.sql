SELECT snapshot_date, id, search_id, feed, count(DISTINCT search_id) OVER advert AS n_searches, price, area,
       CASE WHEN area > 0 AND price >= 2000 * area THEN price / area END AS rate,
       rooms, floor, elevator, street, district, admin_area, city, province, title, link
FROM {{typed_snapshot_listings}}
WINDOW advert AS (PARTITION BY snapshot_date, id)
QUALIFY row_number() OVER (advert ORDER BY price IS NULL, feed DESC, search_id) = 1
