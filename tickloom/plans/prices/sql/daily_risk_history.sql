SELECT ticker, date, previous_close, simple_return, log_return, volatility_p21, volatility_p60,
       overnight_log_ret, today_log_ret, overnight_volatility_p21, today_volatility_p21
FROM ${measured_bars}
