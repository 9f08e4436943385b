SELECT ticker, CAST(year(date) AS INT) AS year, CAST(count(*) AS INT) AS bars,
       sum(overnight_log_ret) AS overnight_sum, sum(today_log_ret) AS today_sum,
       stddev_samp(overnight_log_ret) AS overnight_volatility,
       stddev_samp(today_log_ret) AS today_volatility,
       var_samp(overnight_log_ret)
           / nullif(var_samp(overnight_log_ret) + var_samp(today_log_ret), 0) AS overnight_share
FROM ${measured_bars}
WHERE overnight_log_ret IS NOT NULL AND today_log_ret IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
