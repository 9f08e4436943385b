WITH neighbours AS (
    SELECT *, lag(volatility_p21) OVER series AS prior_volatility,
           lead(log_return) OVER series AS next_return
    FROM ${measured_bars}
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, log_return, prior_volatility, log_return / prior_volatility AS score,
       CASE
           WHEN stock_splits > 0 THEN 'split'
           WHEN abs(log_return + next_return) < abs(log_return) / 4 THEN 'spike'
           ELSE 'move'
       END AS kind
FROM neighbours
WHERE prior_volatility > 1e-9 AND abs(score) > 4
