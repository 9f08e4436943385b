WITH errors AS (
    SELECT *,
           lag(rate) OVER curve
               + (lead(rate) OVER curve - lag(rate) OVER curve)
               / (lead(days) OVER curve - lag(days) OVER curve)
               * (days - lag(days) OVER curve) AS expected_rate,
           rate - expected_rate AS error
    FROM ${usable_knots}
    WINDOW curve AS (PARTITION BY curve_id, curve_date ORDER BY days)
), largest AS (
    SELECT * FROM errors
    QUALIFY abs(error) >= max(abs(error)) OVER (PARTITION BY curve_id, curve_date) - 1e-12
)
SELECT * FROM largest
QUALIFY days = min(days) OVER (PARTITION BY curve_id, curve_date)
