-- Every complete snapshot with its neighbours in its series.
SELECT *,
       lag(snapshot_date) OVER series AS previous_date,
       lead(snapshot_date) OVER series AS next_date,
       row_number() OVER series AS ordinal
FROM (SELECT DISTINCT search_id, feed, snapshot_date FROM snapshot_manifest)
WINDOW series AS (PARTITION BY search_id, feed ORDER BY snapshot_date)
