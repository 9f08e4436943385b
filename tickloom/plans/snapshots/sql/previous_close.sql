SELECT ticker, date, close, previous_close FROM ${measured_bars}
