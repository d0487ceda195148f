WITH comparisons AS (SELECT * FROM {{snapshot_calendar}} WHERE next_date IS NULL AND previous_date IS NOT NULL)
SELECT * FROM {{changes_of_comparisons}}
