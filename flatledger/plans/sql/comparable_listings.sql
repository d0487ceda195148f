WITH rated AS (SELECT * FROM {{current_adverts}} WHERE rate IS NOT NULL)
SELECT a.id, (row_number() OVER (PARTITION BY a.id ORDER BY abs(a.area - b.area), b.id))::INTEGER AS neighbour_rank,
       b.id AS comparable_id, abs(a.area - b.area)::DECIMAL(8, 2) AS area_gap, a.price, b.price AS comparable_price
FROM rated a JOIN rated b USING (province, city, district, rooms)
WHERE a.id <> b.id
QUALIFY neighbour_rank <= 5
