SELECT province, city, district,
       (row_number() OVER (
           place ORDER BY (price * 100)::HUGEINT * 100000000000000000000 // (area * 100)::HUGEINT, id
       ))::INTEGER AS bargain_rank,
       id, price, area, rate, median(rate) OVER place AS district_median, rate / district_median AS ratio, link
FROM {{current_adverts}}
WHERE province IS NOT NULL AND city IS NOT NULL AND district IS NOT NULL AND rate IS NOT NULL
WINDOW place AS (PARTITION BY province, city, district)
QUALIFY bargain_rank <= 10
