SELECT row_id, ticker, ts, volume_change FROM ${features_everywhere}
