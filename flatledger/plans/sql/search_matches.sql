WITH wishes AS (
    SELECT search_id, string_split(path, '/')[-2] AS province, string_split(path, '/')[-1] AS city,
           try_cast(
               regexp_extract(list_filter(params, lambda p: p.key = 'priceMax')[1].value, '^\d{1,12}$') AS BIGINT
           ) AS cap
    FROM searches
),
listings AS {{snapshot_listings}}
SELECT w.search_id, a.id, a.price, a.link,
       EXISTS (
           SELECT 1 FROM listings l
           WHERE l.search_id = w.search_id AND l.id = a.id AND l.snapshot_date = a.snapshot_date
       ) AS in_own_results
FROM wishes w JOIN {{current_adverts}} a
  ON w.province = translate(lower(a.province), 'ąćęłńóśźż ', 'acelnoszz-')
 AND w.city = translate(lower(a.city), 'ąćęłńóśźż ', 'acelnoszz-')
WHERE cap IS NULL OR a.price <= cap
