SELECT * EXCLUDE (country, brand_name) FROM daily_prices
