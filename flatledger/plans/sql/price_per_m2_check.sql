SELECT search_id, feed, snapshot_date, line_no, id, price, area, price_per_m2, price / area AS computed
FROM {{typed_listings}}
WHERE area > 0
  AND price NOT BETWEEN (price_per_m2::DECIMAL(24, 2) - 1) * area AND (price_per_m2::DECIMAL(24, 2) + 1) * area
