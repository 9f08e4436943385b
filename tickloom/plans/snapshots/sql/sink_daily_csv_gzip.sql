SELECT date, ticker, open, close, volume FROM ${measured_bars}
