WITH weighted AS (
    SELECT *, previous_close * lag(volume) OVER (PARTITION BY ticker ORDER BY date) AS weight
    FROM ${measured_bars}
)
SELECT industry, date, count(*) AS tickers, count(*) FILTER (simple_return > 0) AS advancers,
       avg(simple_return) AS mean_return, stddev_samp(simple_return) AS dispersion,
       sum(weight * simple_return) FILTER (weight > 0) / sum(weight) FILTER (weight > 0)
           AS weighted_return
FROM weighted
WHERE simple_return IS NOT NULL AND industry IS NOT NULL
GROUP BY ALL
