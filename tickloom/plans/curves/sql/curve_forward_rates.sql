SELECT curve_id, curve_date, t1, t2, (r2 * t2 - r1 * t1) / (t2 - t1) / 100 AS forward_rate,
       exp(-r2 / 100 * t2 / 365) AS discount_factor, r2 < r1 AS inverted
FROM ${curve_segments}
