WITH pasts AS (
    SELECT ticker, date, log_return,
           list(log_return * log_return ORDER BY date) FILTER (log_return IS NOT NULL)
               OVER (PARTITION BY ticker ORDER BY date) AS squares
    FROM ${measured_bars}
)
SELECT ticker, date, log_return,
       sqrt(list_reduce(squares, lambda v, square: 0.94e0 * v + 0.06e0 * square)) AS ewma_volatility
FROM pasts
