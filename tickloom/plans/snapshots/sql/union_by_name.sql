SELECT 'price_history' AS source, * FROM price_history
UNION ALL BY NAME
SELECT 'daily_prices' AS source, * FROM daily_prices
