WITH RECURSIVE kept AS (
    SELECT * FROM ${measured_bars}
), linked AS MATERIALIZED (
    SELECT ticker, peer FROM ${industry_correlations} WHERE common_days >= 60 AND correlation >= 0.8
), reachable (ticker, other) AS (
    SELECT DISTINCT ticker, ticker FROM kept
    UNION
    SELECT reachable.ticker, peer FROM reachable JOIN linked ON linked.ticker = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.ticker = reachable.ticker) AS links
FROM reachable
GROUP BY ticker
