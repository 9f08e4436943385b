SELECT *
FROM (SELECT DISTINCT * FROM zero_curves WHERE days IS NOT NULL AND isfinite(rate))
WINDOW curve AS (PARTITION BY curve_id, curve_date)
QUALIFY count(*) OVER curve >= 2 AND count(*) OVER curve = count(DISTINCT days) OVER curve
