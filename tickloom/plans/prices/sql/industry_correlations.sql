-- All comparable pairs of one industry among the bars of a relation `kept`.
WITH labelled AS (
    SELECT ticker, date, log_return,
           first_value(industry) OVER (PARTITION BY ticker ORDER BY date DESC) AS industry
    FROM kept
)
SELECT a.ticker, a.industry, b.ticker AS peer, CAST(count(*) AS INT) AS common_days,
       corr(a.log_return, b.log_return) AS correlation
FROM labelled a
JOIN labelled b ON a.industry = b.industry AND a.date = b.date AND a.ticker != b.ticker
WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
GROUP BY ALL
HAVING min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
