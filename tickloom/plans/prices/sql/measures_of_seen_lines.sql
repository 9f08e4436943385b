-- The bars and measures of a relation `seen`: typed lines, each labelled with the `as_of` date of
-- a view in which it counts.
WITH bars AS (
    SELECT * FROM seen
    QUALIFY row_id = max(row_id) OVER (PARTITION BY as_of, ticker, date)
), ratios AS (
    SELECT *, lag(close) OVER (PARTITION BY as_of, ticker ORDER BY date) AS previous_close,
           (close + dividends) / previous_close AS whole,
           (open + dividends) / previous_close AS overnight,
           close / open AS today
    FROM bars
), bar_returns AS (
    SELECT * EXCLUDE (whole, overnight, today),
           CASE WHEN isfinite(whole) THEN whole - 1 END AS simple_return,
           CASE WHEN isfinite(whole) AND whole > 0 THEN ln(whole) END AS log_return,
           CASE WHEN isfinite(overnight) AND overnight > 0 THEN ln(overnight) END
               AS overnight_log_ret,
           CASE WHEN isfinite(today) AND today > 0 THEN ln(today) END AS today_log_ret
    FROM ratios
)
SELECT * EXCLUDE (overnight_log_ret, today_log_ret),
       CASE WHEN count(log_return) OVER p21 = 21 THEN stddev_samp(log_return) OVER p21 END
           AS volatility_p21,
       CASE WHEN count(log_return) OVER p60 = 60 THEN stddev_samp(log_return) OVER p60 END
           AS volatility_p60,
       overnight_log_ret,
       today_log_ret,
       CASE WHEN count(overnight_log_ret) OVER p21 = 21
           THEN stddev_samp(overnight_log_ret) OVER p21 END AS overnight_volatility_p21,
       CASE WHEN count(today_log_ret) OVER p21 = 21
           THEN stddev_samp(today_log_ret) OVER p21 END AS today_volatility_p21
FROM bar_returns
WINDOW p21 AS (PARTITION BY as_of, ticker ORDER BY date ROWS 20 PRECEDING),
       p60 AS (PARTITION BY as_of, ticker ORDER BY date ROWS 59 PRECEDING)
