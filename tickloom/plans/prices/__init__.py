"""Build a corrected daily price history from raw records, and compute returns and risk metrics."""
