WITH stored AS (
    SELECT * FROM listing_snapshots
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (search_id, feed, snapshot_date, line_no))))
),
readable AS (
    SELECT * FROM (
        SELECT search_id, feed, snapshot_date, line_no,
               COLUMNS(* EXCLUDE (search_id, feed, snapshot_date, line_no)) IS NOT NULL
        FROM {{typed_listings}}
    ) UNPIVOT (is_readable FOR field IN (COLUMNS(* EXCLUDE (search_id, feed, snapshot_date, line_no))))
),
cells AS (
    SELECT *, nullif(trim(text, {{white_space}}), '') AS stripped
    FROM stored JOIN readable USING (search_id, feed, snapshot_date, line_no, field)
)
SELECT feed, snapshot_date, field, count(*) AS n_rows,
       count(*) FILTER (stripped IS NULL) AS n_blank,
       count(stripped) FILTER (NOT is_readable) AS n_unreadable,
       count(DISTINCT stripped) AS n_distinct,
       max(length(text))::INTEGER AS max_length
FROM cells
GROUP BY ALL
