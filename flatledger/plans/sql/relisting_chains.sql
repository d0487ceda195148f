WITH RECURSIVE relisted AS {{relistings}},
edges AS (
    SELECT search_id, feed, old_id AS id, new_id AS other FROM relisted
    UNION SELECT search_id, feed, new_id, old_id FROM relisted
),
reach AS (
    SELECT search_id, feed, id, id AS member FROM edges
    UNION
    SELECT r.search_id, r.feed, r.id, e.other
    FROM reach r JOIN edges e ON e.search_id = r.search_id AND e.feed = r.feed AND e.id = r.member
)
SELECT search_id, feed, id, first(member ORDER BY snapshot_date, member) AS chain_id,
       count(DISTINCT member) AS chain_size,
       min(snapshot_date) AS chain_first_seen, max(snapshot_date) AS chain_last_seen
FROM reach
JOIN (SELECT search_id, feed, id AS member, snapshot_date FROM {{snapshot_listings}}) USING (search_id, feed, member)
GROUP BY ALL
