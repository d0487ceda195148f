SELECT search_id, feed, snapshot_date, id, count(*) AS n_rows, min(line_no) AS first_line_no,
       count(DISTINCT coalesce(price, '')) AS n_prices, count(DISTINCT coalesce(link, '')) AS n_links
FROM {{keyed_rows}}
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
