WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM ${measured_bars}
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS bars, close,
       CAST(count(*) FILTER (volume > 0) AS INT) AS traded_bars
FROM runs
WHERE close IS NOT NULL
GROUP BY ticker, close, run
HAVING count(*) >= 5
