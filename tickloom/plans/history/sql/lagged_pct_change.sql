SELECT row_id, ticker, ts, lagged_volume_change FROM ${features_everywhere}
