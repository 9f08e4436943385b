SELECT industry, date, CAST(row_number() OVER leaders AS INT) AS rank, ticker, volatility_p21
FROM ${measured_bars}
WHERE industry IS NOT NULL AND volatility_p21 IS NOT NULL
WINDOW leaders AS (PARTITION BY industry, date ORDER BY volatility_p21 DESC, ticker)
QUALIFY rank <= 5
