WITH announced AS (
    SELECT search_id, feed, snapshot_date, min(completed_at) AS completed_at FROM snapshot_manifest GROUP BY ALL
),
ready AS (
    SELECT search_id, snapshot_date, max(completed_at) AS ready_at FROM announced GROUP BY ALL HAVING count(*) = 2
),
comparisons AS (
    SELECT r.search_id, a.feed, r.snapshot_date, max(a.snapshot_date) AS previous_date
    FROM ready r JOIN announced a
      ON a.search_id = r.search_id AND a.snapshot_date < r.snapshot_date AND a.completed_at <= r.ready_at
    GROUP BY ALL
),
sizes AS (SELECT search_id, snapshot_date, count(*) AS n FROM {{changes_of_comparisons}} GROUP BY ALL)
SELECT search_id, snapshot_date, line_no, recipient, 'raport@lokale.example' AS sender,
       'zmiana tydzień do tygodnia' AS subject, ready_at, coalesce(n, 0) AS n_changes
FROM ready JOIN {{recipient_lines}} USING (search_id) LEFT JOIN sizes USING (search_id, snapshot_date)
