SELECT * FROM ${drop_unused_columns} WHERE ticker IN (SELECT unnest(tickers) FROM snapshot_runs)
