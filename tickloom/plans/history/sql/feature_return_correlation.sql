WITH ranked AS (
    SELECT *,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS return_rank
    FROM ${feature_target_pairs}
    WINDOW by_value AS (PARTITION BY ticker, feature ORDER BY round(value, 12)),
           by_return AS (PARTITION BY ticker, feature ORDER BY round(log_returns, 12))
), measured AS (
    SELECT ticker, feature, count(*) AS pairs, corr(value, log_returns) AS pearson,
           corr(value_rank, return_rank) AS spearman,
           count(*) >= 3 AND count(DISTINCT value_rank) > 1 AND count(DISTINCT return_rank) > 1
               AS is_defined
    FROM ranked
    GROUP BY ticker, feature
)
SELECT ticker, feature, pairs, CASE WHEN is_defined THEN pearson END AS pearson,
       CASE WHEN is_defined THEN spearman END AS spearman
FROM measured
