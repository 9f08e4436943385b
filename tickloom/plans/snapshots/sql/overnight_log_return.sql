SELECT ticker, date, overnight_log_ret FROM ${measured_bars}
