SELECT ticker, date, today_log_ret FROM ${measured_bars}
