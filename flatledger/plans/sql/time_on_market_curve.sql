WITH spells AS (SELECT * FROM {{listing_spells}} WHERE NOT from_start),
durations AS (
    SELECT feed, days, count(ended_on) AS n_ended, count(*) - count(ended_on) AS n_open FROM spells GROUP BY ALL
),
curve AS (
    SELECT feed, days, (SELECT count(*) FROM spells s WHERE s.feed = d.feed AND s.days >= d.days) AS at_risk,
           n_ended, n_open
    FROM durations d
)
SELECT *, product(1 - n_ended / at_risk) OVER (PARTITION BY feed ORDER BY days) AS survival FROM curve
