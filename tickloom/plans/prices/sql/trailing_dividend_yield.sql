SELECT ticker, date,
       CAST(count(*) FILTER (dividends > 0) OVER past_year AS INT) AS payments,
       coalesce(sum(dividends) FILTER (dividends > 0) OVER past_year, 0) AS trailing_dividends,
       CASE WHEN close > 0 THEN trailing_dividends / close END AS dividend_yield
FROM ${measured_bars}
WINDOW past_year AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
