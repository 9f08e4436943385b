SELECT row_id, file_date, day AS date, ticker,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits,
       industry_tag AS industry
FROM ${dated_lines}
WHERE ticker IS NOT NULL AND day IS NOT NULL
