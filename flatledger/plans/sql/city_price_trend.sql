WITH weeks AS (
    SELECT province, city, snapshot_date, count(*) AS n_adverts, median(rate) AS median_rate
    FROM {{market_listings}} WHERE province IS NOT NULL AND city IS NOT NULL AND rate IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       w.median_rate / max(e.median_rate) FILTER (e.snapshot_date = w.snapshot_date - 7) AS week_ratio,
       avg(e.median_rate) AS mean_4_weeks
FROM weeks w JOIN weeks e USING (province, city)
WHERE e.snapshot_date BETWEEN w.snapshot_date - 21 AND w.snapshot_date
GROUP BY w.province, w.city, w.snapshot_date, w.n_adverts, w.median_rate
