WITH asked AS (
    SELECT curve_id, curve_date, CAST(count(*) AS INT) AS knots, 30 AS maturity
    FROM ${usable_knots}
    GROUP BY curve_id, curve_date
    QUALIFY curve_date = max(curve_date) OVER (PARTITION BY curve_id)
)
SELECT curve_id, curve_date, knots, zero_rate AS rate_30 FROM ${rates_of_asked_points}
