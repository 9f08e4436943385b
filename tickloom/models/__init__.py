"""Statistical and machine learning models of returns, volatility and curves.

Per-ticker and per-curve models are fitted within a single task. Market-wide models are fitted in
passes over the data, each of which collects only a small array of sums to the driver.
"""
