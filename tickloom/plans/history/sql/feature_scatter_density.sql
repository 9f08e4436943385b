SELECT feature, CAST(floor(200 * log_returns) AS INT) AS x_bin,
       CAST(floor(10 * ln(1 + value)) AS INT) AS y_bin, count(*) AS points
FROM ${feature_target_pairs}
WHERE value > -1
GROUP BY ALL
