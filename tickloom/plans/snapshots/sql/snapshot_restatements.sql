WITH published AS (
    SELECT * FROM ${published_snapshots}
), restated AS (
    WITH seen AS (
        SELECT * FROM (SELECT DISTINCT file_date AS as_of FROM daily_prices)
        JOIN ${typed_lines} ON date BETWEEN as_of - 90 AND as_of AND file_date >= as_of - 90
    )
    SELECT * FROM ${measures_of_seen_lines} WHERE date = as_of
)
SELECT n.date, n.ticker, if(o.ticker IS NULL, 'added', 'changed') AS change,
       o.log_return AS old_log_return, n.log_return AS new_log_return,
       o.volatility_p21 AS old_volatility_p21, n.volatility_p21 AS new_volatility_p21,
       o.volatility_p60 AS old_volatility_p60, n.volatility_p60 AS new_volatility_p60
FROM restated n
LEFT JOIN published o ON o.date = n.date AND o.ticker = n.ticker
WHERE o.ticker IS NULL
   OR (o.log_return IS NULL) != (n.log_return IS NULL)
   OR (o.volatility_p21 IS NULL) != (n.volatility_p21 IS NULL)
   OR (o.volatility_p60 IS NULL) != (n.volatility_p60 IS NULL)
   OR abs(o.log_return - n.log_return) > 1e-9
   OR abs(o.volatility_p21 - n.volatility_p21) > 1e-9
   OR abs(o.volatility_p60 - n.volatility_p60) > 1e-9
