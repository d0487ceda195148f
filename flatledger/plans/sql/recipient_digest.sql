WITH follows AS (
    SELECT DISTINCT search_id, lower(recipient) AS recipient FROM {{recipient_lines}}
    WHERE regexp_full_match(recipient, '[^@]+@[^@]+') AND translate(recipient, {{white_space}}, '') = recipient
)
SELECT recipient, id, change, price, link, count(DISTINCT search_id) OVER news AS n_searches
FROM {{snapshot_diff}} JOIN follows USING (search_id)
WHERE id IS NOT NULL
WINDOW news AS (PARTITION BY recipient, id, change)
QUALIFY row_number() OVER (
    news ORDER BY snapshot_date DESC, search_id, feed DESC, price NULLS LAST, link NULLS LAST
) = 1
