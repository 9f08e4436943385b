WITH marked AS (
    SELECT *, coalesce(days IS NOT NULL AND isfinite(rate), false) AS good FROM zero_curves
)
SELECT curve_id, curve_date, count(*) AS lines, count(*) FILTER (NOT good) AS bad_lines,
       count(DISTINCT (days, rate)) FILTER (good) AS knots,
       min(days) FILTER (good) AS min_days, max(days) FILTER (good) AS max_days,
       CASE
           WHEN knots > count(DISTINCT days) FILTER (good) THEN 'conflict'
           WHEN knots < 2 THEN 'too_few'
           ELSE 'ok'
       END AS status
FROM marked
GROUP BY curve_id, curve_date
