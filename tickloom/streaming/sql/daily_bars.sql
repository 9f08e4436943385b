SELECT ticker, CAST(ts AS DATE) AS date, first(close ORDER BY ts, close) AS first_close,
       max(close) AS high, min(close) AS low, last(close ORDER BY ts, close) AS last_close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS row_count
FROM (SELECT DISTINCT ticker, ts, close, volume FROM ${timed_history})
WHERE ticker IS NOT NULL AND ts IS NOT NULL AND close IS NOT NULL
GROUP BY ALL
