WITH rates AS (
    SELECT curve_date, zero_rate FROM ${constant_maturity_rates}
    WHERE curve_id = 'usa.base' AND maturity = 30
), steps AS (
    SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date
    FROM ${measured_bars}
), excesses AS (
    SELECT ticker, log_return - zero_rate * (date - previous_date) / 365 AS excess
    FROM steps ASOF JOIN rates ON previous_date >= curve_date
    WHERE date BETWEEN DATE '2014-10-04' AND DATE '2015-01-02'
)
SELECT ticker, CAST(count(excess) AS INT) AS bars, avg(excess) AS mean_excess,
       stddev_samp(excess) AS volatility,
       CASE WHEN volatility >= 1e-12 THEN mean_excess / volatility END AS sharpe
FROM excesses
GROUP BY ticker
HAVING count(excess) >= 21
