SELECT row_number() OVER (ORDER BY ticker NULLS LAST, ts NULLS LAST, row_id) AS position,
       row_id, ticker, ts, close, volume
FROM ${timed_history}
WHERE country = 'usa'
