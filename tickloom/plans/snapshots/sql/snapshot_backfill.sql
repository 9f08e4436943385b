SELECT * FROM ${published_snapshots} WHERE date IN (SELECT file_date FROM daily_prices)
