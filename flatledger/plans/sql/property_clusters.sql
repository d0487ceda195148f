WITH RECURSIVE adverts AS {{latest_adverts}},
matches AS (
    SELECT a.id, b.id AS other
    FROM adverts a JOIN adverts b USING (province, city, street, rooms, floor)
    WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL
      AND abs(a.area - b.area) <= 0.5 AND abs(a.price - b.price) <= 0.03 * greatest(a.price, b.price)
),
reach AS (
    SELECT id, id AS member FROM adverts
    UNION SELECT reach.id, other FROM reach JOIN matches ON matches.id = reach.member
)
SELECT id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
