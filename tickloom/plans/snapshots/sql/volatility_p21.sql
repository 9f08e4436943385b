SELECT ticker, date, volatility_p21 FROM ${measured_bars}
