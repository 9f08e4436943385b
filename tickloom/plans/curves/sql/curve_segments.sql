SELECT curve_id, curve_date, lag(days) OVER curve AS t1, days AS t2, lag(rate) OVER curve AS r1,
       rate AS r2, lag(days, 2) OVER curve IS NULL AS is_first,
       lead(days) OVER curve IS NULL AS is_last
FROM ${usable_knots}
WINDOW curve AS (PARTITION BY curve_id, curve_date ORDER BY days)
QUALIFY t1 IS NOT NULL
