SELECT * RENAME (industry_tag AS industry) FROM daily_prices
