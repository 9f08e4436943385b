SELECT row_id, ticker, ts, close, volume
FROM ${timed_history}
WHERE country = 'usa' AND ticker IS NOT NULL
  AND ts BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2005-12-31'
