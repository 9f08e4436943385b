WITH asked AS (
    SELECT DISTINCT curve_id, curve_date, unnest([30, 91, 182, 365, 730, 1825, 3650]) AS maturity
    FROM ${usable_knots}
), changes AS (
    SELECT curve_id, curve_date, maturity, zero_rate,
           zero_rate - lag(zero_rate) OVER (PARTITION BY curve_id, maturity ORDER BY curve_date)
               AS change
    FROM ${rates_of_asked_points}
)
SELECT *,
       CASE WHEN count(change) OVER p21 = 21 THEN stddev_samp(change) OVER p21 END AS volatility_p21
FROM changes
WINDOW p21 AS (PARTITION BY curve_id, maturity ORDER BY curve_date ROWS 20 PRECEDING)
