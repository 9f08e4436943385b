WITH pauses AS (
    SELECT ticker, date AS last_seen,
           lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_seen
    FROM (SELECT DISTINCT ticker, date FROM ${typed_lines})
)
SELECT ticker, last_seen, next_seen, CAST(count(*) AS INT) AS missing_days,
       min(file_date) AS first_missing
FROM pauses
JOIN (SELECT DISTINCT file_date FROM daily_prices)
    ON file_date > last_seen AND file_date < next_seen
GROUP BY ALL
