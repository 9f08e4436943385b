WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY ticker ORDER BY lagged_volume_change) - 1 AS k,
           count(*) OVER (PARTITION BY ticker) AS n
    FROM ${table_volume_features}
    WHERE log_returns IS NOT NULL AND lagged_volume_change IS NOT NULL
)
SELECT ticker, CAST(1 + (5 * k) // n AS INT) AS quintile, count(*) AS row_count,
       min(lagged_volume_change) AS min_change, max(lagged_volume_change) AS max_change,
       avg(log_returns) AS mean_return, avg(CAST(log_returns > 0 AS INT)) AS up_share
FROM ranked
GROUP BY ALL
