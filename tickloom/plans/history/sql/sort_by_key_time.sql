SELECT row_id, ticker, ts, close, volume
FROM ${timed_history}
ORDER BY ticker NULLS LAST, ts NULLS LAST, row_id
