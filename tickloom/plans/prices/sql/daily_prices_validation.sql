SELECT row_id, file_date, date, ticker,
       CASE
           WHEN ticker IS NULL THEN 'no_ticker'
           WHEN day IS NULL THEN 'bad_date'
           WHEN row_id < max(row_id) OVER (PARTITION BY ticker, day) THEN 'superseded'
           WHEN (isfinite(open) AND open > 0 AND isfinite(close) AND close > 0) IS NOT TRUE
               THEN 'bad_price'
           WHEN (isfinite(dividends) AND dividends >= 0) IS NOT TRUE THEN 'bad_dividends'
       END AS reason
FROM ${dated_lines}
QUALIFY reason IS NOT NULL
