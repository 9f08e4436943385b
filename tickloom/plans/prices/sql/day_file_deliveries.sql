WITH delays AS (
    SELECT file_date, CASE WHEN ticker IS NOT NULL THEN CAST(file_date - day AS INT) END AS delay
    FROM ${dated_lines}
)
SELECT file_date, count(*) AS lines, count(*) - count(delay) AS unusable,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS on_time,
       count(*) FILTER (delay > 0) AS late, max(delay) AS longest_delay
FROM delays
GROUP BY file_date
