SELECT * EXCLUDE (log_returns) FROM ${feature_values}
