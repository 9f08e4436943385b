WITH market AS (
    SELECT *, avg(log_return) OVER (PARTITION BY date) AS market_return FROM ${measured_bars}
)
SELECT ticker, date, market_return,
       CASE WHEN count(log_return) OVER p60 = 60
                AND min(market_return) OVER p60 < max(market_return) OVER p60
           THEN regr_slope(log_return, market_return) OVER p60 END AS beta
FROM market
WINDOW p60 AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
