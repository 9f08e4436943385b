SELECT row_id, ticker, ts, log_returns FROM ${features_everywhere}
