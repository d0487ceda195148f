WITH located AS (
    SELECT *, CASE WHEN street IS NOT NULL THEN 'street'
                   WHEN district[:4] IN ('ul. ', 'os. ', 'al. ') THEN 'district'
                   WHEN admin_area[:4] IN ('ul. ', 'os. ', 'al. ') THEN 'admin_area'
                   ELSE 'street' END AS street_level
    FROM {{latest_adverts}}
),
repaired AS (
    SELECT id, city, province, street_level <> 'street' AS moved,
           CASE street_level WHEN 'district' THEN district WHEN 'admin_area' THEN admin_area ELSE street END AS street,
           if(street_level = 'district', NULL, district) AS district,
           if(street_level = 'admin_area', NULL, admin_area) AS admin_area
    FROM located
),
winners AS (
    SELECT province, city, street, district AS elected FROM repaired WHERE district IS NOT NULL
    GROUP BY province, city, street, district
    QUALIFY row_number() OVER (PARTITION BY province, city, street ORDER BY count(*) DESC, district) = 1
)
SELECT id, street, coalesce(district, elected) AS district, admin_area, city, province, moved,
       district IS NULL AND elected IS NOT NULL AS filled
FROM repaired LEFT JOIN winners USING (province, city, street)
