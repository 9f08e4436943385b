-- The rows of a relation `asked`, with a curve and a maturity, and the zero rate there.
SELECT asked.*, t1, t2, (r1 + (r2 - r1) / (t2 - t1) * (maturity - t1)) / 100 AS zero_rate
FROM asked
LEFT JOIN ${curve_segments} segments
    ON segments.curve_id = asked.curve_id AND segments.curve_date = asked.curve_date
    AND maturity IS NOT NULL AND (is_first OR maturity > t1) AND (is_last OR maturity <= t2)
