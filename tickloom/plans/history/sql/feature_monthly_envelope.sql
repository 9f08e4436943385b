SELECT ticker, CAST(date_trunc('month', ts) AS DATE) AS month, feature, count(value) AS present,
       count(*) FILTER (value IS NULL) AS missing, min(value) AS low, avg(value) AS mean,
       max(value) AS high
FROM ${feature_series_long}
GROUP BY ALL
