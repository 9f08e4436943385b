WITH counts AS (
    SELECT ticker, count(*) AS days, count(*) FILTER (breach) AS breaches,
           breaches / days AS breach_share
    FROM ${rolling_value_at_risk}
    WHERE breach IS NOT NULL
    GROUP BY ticker
)
SELECT *,
       2 * coalesce(breaches * ln(nullif(breach_share, 0) * 61 / 3), 0)
           + 2 * coalesce((days - breaches) * ln(nullif(1 - breach_share, 0) * 61 / 58), 0)
           AS likelihood_ratio,
       likelihood_ratio > 3.841459 AS rejected
FROM counts
