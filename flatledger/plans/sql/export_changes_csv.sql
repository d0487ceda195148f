SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id ORDER BY feed DESC, id NULLS LAST, change, price NULLS LAST, link NULLS LAST
       ) AS pos,
       feed, id, change, price, link
FROM {{snapshot_diff}}
