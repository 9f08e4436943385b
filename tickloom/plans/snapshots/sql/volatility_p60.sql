SELECT ticker, date, volatility_p60 FROM ${measured_bars}
