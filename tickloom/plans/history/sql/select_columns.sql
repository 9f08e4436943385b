SELECT ts, ticker, close, volume, row_id FROM ${timed_history}
