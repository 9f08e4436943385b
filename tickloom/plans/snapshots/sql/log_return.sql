SELECT ticker, date, log_return FROM ${measured_bars}
