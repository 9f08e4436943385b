SELECT * FROM ${feature_values}
WHERE feature != 'log_returns' AND log_returns IS NOT NULL AND value IS NOT NULL
