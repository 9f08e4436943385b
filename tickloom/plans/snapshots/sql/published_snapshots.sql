-- The snapshot of every day that has a file or a run, from the files of its own look-back.
WITH days AS (
    SELECT file_date AS as_of FROM daily_prices UNION SELECT date FROM ${dated_runs}
), seen AS (
    SELECT * FROM days
    JOIN ${typed_lines}
        ON date BETWEEN as_of - 90 AND as_of AND file_date BETWEEN as_of - 90 AND as_of
)
SELECT date, ticker, close, previous_close, simple_return, log_return, volatility_p21,
       volatility_p60, overnight_log_ret, today_log_ret, overnight_volatility_p21,
       today_volatility_p21
FROM ${measures_of_seen_lines}
WHERE date = as_of
