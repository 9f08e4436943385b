WITH pasts AS (
    SELECT ticker, date, log_return, list_sort(list(log_return) OVER past)[1:3] AS worst
    FROM ${measured_bars}
    WINDOW past AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
    QUALIFY count(log_return) OVER past = 60
)
SELECT ticker, date, log_return, worst[3] AS value_at_risk, list_avg(worst) AS expected_shortfall,
       worst[3] - log_return > 1e-12 AS breach
FROM pasts
