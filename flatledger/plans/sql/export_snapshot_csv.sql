SELECT search_id, feed, snapshot_date,
       row_number() OVER (PARTITION BY search_id, feed ORDER BY line_no) AS record_no,
       nullif(COLUMNS(* EXCLUDE (search_id, feed, snapshot_date, line_no)), '')
FROM listing_snapshots
SEMI JOIN (SELECT * FROM {{snapshot_calendar}} WHERE next_date IS NULL) USING (search_id, feed, snapshot_date)
