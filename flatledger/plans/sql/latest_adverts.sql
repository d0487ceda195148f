-- Each advert as it was last seen.
SELECT * FROM {{market_listings}} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
