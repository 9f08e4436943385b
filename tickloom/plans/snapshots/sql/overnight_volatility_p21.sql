SELECT ticker, date, overnight_volatility_p21 FROM ${measured_bars}
