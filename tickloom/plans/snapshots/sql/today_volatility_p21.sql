SELECT ticker, date, today_volatility_p21 FROM ${measured_bars}
