WITH started AS (
    SELECT * EXCLUDE (date_text), ${day_as_written} AS first_day
    FROM (SELECT *, start_date AS date_text FROM range_requests)
)
SELECT * EXCLUDE (date_text), ${day_as_written} AS last_day
FROM (SELECT *, end_date AS date_text FROM started)
