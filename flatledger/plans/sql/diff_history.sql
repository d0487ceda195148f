WITH comparisons AS (SELECT * FROM {{snapshot_calendar}} WHERE previous_date IS NOT NULL)
SELECT * FROM {{changes_of_comparisons}}
