SELECT curve_id, curve_date, count(*) AS requests, count(zero_rate) AS answered,
       count(*) FILTER (maturity < t1 OR maturity > t2) AS extrapolated, avg(zero_rate) AS mean_rate
FROM ${priced_flows}
WHERE curve_id IS NOT NULL AND curve_date IS NOT NULL
GROUP BY ALL
