SELECT row_id, ticker, ts, lagged_volume FROM ${features_everywhere}
