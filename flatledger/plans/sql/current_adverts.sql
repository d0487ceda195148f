-- The market on its latest date.
SELECT * FROM {{market_listings}} QUALIFY snapshot_date = max(snapshot_date) OVER ()
