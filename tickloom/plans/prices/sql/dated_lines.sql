-- Every delivered line with the day it is about.
SELECT * EXCLUDE (date_text), ${day_as_written} AS day
FROM (SELECT *, date AS date_text FROM daily_prices)
