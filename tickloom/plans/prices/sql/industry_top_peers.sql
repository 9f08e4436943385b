WITH kept AS (
    SELECT * FROM ${measured_bars} WHERE date BETWEEN DATE '2014-10-04' AND DATE '2015-01-02'
)
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INT) AS rank,
       industry, peer, common_days, correlation
FROM ${industry_correlations}
WHERE common_days >= 40
QUALIFY rank <= 3
