-- The first row of each id in each complete snapshot, typed.
SELECT typed.*, previous_date, next_date, ordinal
FROM {{typed_listings}} typed JOIN {{snapshot_listings}} USING (search_id, feed, snapshot_date, line_no)
