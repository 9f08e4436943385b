SELECT ticker, date, simple_return FROM ${measured_bars}
