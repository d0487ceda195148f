-- The stored rows with stripped ids. Blank ids and empty prices are null.
SELECT * REPLACE (nullif(trim(id, {{white_space}}), '') AS id, nullif(price, '') AS price)
FROM listing_snapshots
