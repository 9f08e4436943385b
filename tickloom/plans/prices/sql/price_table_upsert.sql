SELECT ticker, date, row_id, open, close, volume, dividends, stock_splits, industry,
       min(file_date) OVER bar AS first_file_date,
       max(file_date) OVER bar AS last_file_date,
       count(*) OVER bar AS deliveries
FROM ${typed_lines}
WINDOW bar AS (PARTITION BY ticker, date)
QUALIFY row_id = max(row_id) OVER bar
