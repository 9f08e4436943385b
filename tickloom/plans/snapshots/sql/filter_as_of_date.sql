SELECT ticker, date, close, previous_close, log_return
FROM ${measured_bars}
WHERE date = DATE '2015-01-02'
