WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age
    FROM ${measured_bars}
), high AS (
    SELECT *, age - row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS spell
    FROM numbered
    WHERE volatility_p21 - volatility_p60 > 1e-9
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS bars,
       max(volatility_p21) AS peak_volatility, min(age) = 1 AS ongoing
FROM high
GROUP BY ticker, spell
