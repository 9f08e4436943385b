SELECT * FROM price_history WHERE country = 'usa'
