WITH shares AS (
    SELECT curve_id, curve_date, unnest([t1, t2]) AS days,
           risk * unnest([t2 - maturity, maturity - t1]) / (t2 - t1) AS part
    FROM ${priced_flows}
    WHERE value IS NOT NULL
)
SELECT curve_id, curve_date, days, count(*) AS flows, sum(part) AS dv01
FROM shares
GROUP BY ALL
