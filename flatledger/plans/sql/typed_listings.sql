WITH cleaned AS (
    SELECT search_id, feed, snapshot_date, line_no, title, link,
           nullif(trim(COLUMNS('^(id|street|district|admin_area|city|province)$'), {{white_space}}), ''),
           translate(COLUMNS('^(price|area|price_per_m2|rooms|floor|elevator|rent)$'), {{white_space}}, '')
    FROM listing_snapshots
),
numerals AS (
    SELECT * REPLACE (
        regexp_extract(price, '^(\d+([.,]\d\d?)?)zł$', 1).replace(',', '.') AS price,
        regexp_extract(area, '^(\d+([.,]\d\d?)?)m²$', 1).replace(',', '.') AS area,
        regexp_extract(price_per_m2, '^(\d+([.,]\d\d?)?)zł/m²$', 1).replace(',', '.') AS price_per_m2,
        regexp_extract(rent, '^(\d+([.,]\d\d?)?)zł$', 1).replace(',', '.') AS rent,
        regexp_extract(rooms, '^\d{1,3}$') AS rooms,
        regexp_extract(floor, '^(parter|-?\d{1,3})(/|$)', 1).replace('parter', '0') AS floor
    )
    FROM cleaned
)
SELECT search_id, feed, snapshot_date, line_no, id,
       try_cast(price AS DECIMAL(14, 2)) AS price,
       try_cast(area AS DECIMAL(8, 2)) AS area,
       try_cast(price_per_m2 AS DECIMAL(14, 2)) AS price_per_m2,
       try_cast(rooms AS INTEGER) AS rooms,
       street, district, admin_area, city, province,
       try_cast(floor AS INTEGER) AS floor,
       CASE elevator WHEN 'tak' THEN true WHEN 'nie' THEN false END AS elevator,
       try_cast(rent AS DECIMAL(14, 2)) AS rent,
       title, link
FROM numerals
