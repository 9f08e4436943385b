SELECT ticker, date, close, log_return, volatility_p21, volatility_p60
FROM ${measured_bars}
QUALIFY date = max(date) OVER (PARTITION BY ticker)
