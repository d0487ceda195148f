WITH rated AS (
    SELECT *, dense_rank() OVER (PARTITION BY province, city ORDER BY snapshot_date) AS nth
    FROM {{market_listings}} WHERE province IS NOT NULL AND city IS NOT NULL AND rate IS NOT NULL
),
steps AS (
    SELECT n.province, n.city, n.snapshot_date, count(o.id) AS n_matched,
           coalesce(exp(avg(ln(n.price / o.price))), 1) AS step
    FROM rated n
    LEFT JOIN rated o ON o.province = n.province AND o.city = n.city AND o.id = n.id AND o.nth = n.nth - 1
    GROUP BY ALL
)
SELECT *, 100 * product(step) OVER (PARTITION BY province, city ORDER BY snapshot_date) AS price_index FROM steps
