SELECT * FROM price_history WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(close)
