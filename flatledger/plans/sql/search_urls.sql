WITH entries AS (
    SELECT search_id, unnest(params) AS entry, generate_subscripts(params, 1) AS pos FROM searches
),
queries AS (
    SELECT search_id,
           string_agg(url_encode(entry.key) || '=' || url_encode(entry.value), '&' ORDER BY pos)
               .replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS query
    FROM entries GROUP BY search_id
)
SELECT search_id, concat(origin, path, '?' || query) AS url, url || '/1' AS counter_url
FROM searches LEFT JOIN queries USING (search_id)
