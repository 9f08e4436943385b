"""Long-term price history jobs: return and volume features, statistics, charts and exports."""
