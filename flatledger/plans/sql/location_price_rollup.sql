SELECT snapshot_date,
       CASE grouping(province, city, district)
            WHEN 0 THEN 'district' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'all' END AS level,
       province, city, district, count(*) AS n_adverts, count(rate) AS n_rated,
       min(price) FILTER (rate IS NOT NULL) AS min_price,
       max(price) FILTER (rate IS NOT NULL) AS max_price,
       median(price::DOUBLE) FILTER (rate IS NOT NULL) AS median_price,
       median(rate) AS median_rate
FROM {{market_listings}}
GROUP BY snapshot_date, ROLLUP (province, city, district)
