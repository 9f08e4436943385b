WITH runs AS (
    SELECT * FROM ${dated_runs} WHERE date IS NOT NULL
), portfolio AS (
    SELECT run_id, avg(simple_return) AS day_return,
           row_number() OVER (PARTITION BY run_id ORDER BY bars.date DESC) AS age
    FROM (SELECT DISTINCT run_id, date, unnest(tickers) AS ticker FROM runs) members
    JOIN ${measured_bars} bars
        ON bars.ticker = members.ticker AND bars.date BETWEEN members.date - 90 AND members.date
    WHERE simple_return IS NOT NULL
    GROUP BY run_id, bars.date
)
SELECT run_id, date, CAST(count(age) AS INT) AS days,
       CASE WHEN count(age) >= 21 THEN stddev_samp(day_return) FILTER (age <= 21) END
           AS volatility_p21
FROM runs
LEFT JOIN portfolio USING (run_id)
GROUP BY run_id, date
