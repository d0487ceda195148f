-- The first row of each id in each complete snapshot.
SELECT *
FROM {{keyed_rows}} JOIN {{snapshot_calendar}} USING (search_id, feed, snapshot_date)
WHERE id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY search_id, feed, snapshot_date, id)
