WITH long AS (
    SELECT market, date, unnest(['mkt_rf', 'smb', 'hml']) AS factor,
           unnest([mkt_rf, smb, hml]) AS value
    FROM ${factor_release_merge}
)
SELECT *,
       product(1 + coalesce(value, 0)) OVER (PARTITION BY market, factor ORDER BY date) AS growth,
       CASE WHEN count(value) OVER p60 = 60 THEN stddev_samp(value) OVER p60 END AS volatility_p60
FROM long
WINDOW p60 AS (PARTITION BY market, factor ORDER BY date RANGE INTERVAL 59 MONTHS PRECEDING)
