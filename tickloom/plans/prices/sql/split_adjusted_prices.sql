WITH factors AS (
    SELECT *, if(stock_splits > 0, stock_splits, 1) AS ratio,
           coalesce(product(if(stock_splits > 0, stock_splits, 1)) OVER later, 1) AS split_factor
    FROM ${measured_bars}
    WINDOW later AS (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT ticker, date, split_factor, open / split_factor AS adj_open,
       close / split_factor AS adj_close, dividends / split_factor AS adj_dividends,
       volume * split_factor AS adj_volume,
       (close + dividends) * ratio / nullif(previous_close, 0) AS gross_return
FROM factors
