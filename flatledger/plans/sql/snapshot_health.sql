WITH snapshots AS (
    SELECT search_id, feed, snapshot_date, coalesce(n, 0) AS n_rows, completed_at
    FROM (SELECT search_id, feed, snapshot_date, count(*) AS n FROM listing_snapshots GROUP BY ALL)
    FULL JOIN (
        SELECT search_id, feed, snapshot_date, min(completed_at) AS completed_at FROM snapshot_manifest GROUP BY ALL
    ) USING (search_id, feed, snapshot_date)
),
compared AS (
    SELECT s.*,
           (SELECT max(n_rows) FROM (
                SELECT n_rows FROM snapshots e
                WHERE e.search_id = s.search_id AND e.feed = s.feed
                  AND e.snapshot_date < s.snapshot_date AND e.completed_at IS NOT NULL
                ORDER BY e.snapshot_date DESC LIMIT 3
           )) AS usual_rows,
           EXISTS (
               SELECT 1 FROM snapshots l
               WHERE l.search_id = s.search_id AND l.feed = s.feed
                 AND l.snapshot_date > s.snapshot_date AND l.completed_at < s.completed_at
           ) AS late
    FROM snapshots s
)
SELECT search_id, feed, snapshot_date, n_rows, usual_rows,
       CASE WHEN completed_at IS NULL THEN 'unfinished'
            WHEN 2 * n_rows < usual_rows THEN 'collapsed'
            ELSE 'ok' END AS status,
       completed_at, late
FROM compared
