SELECT *
FROM (SELECT DISTINCT run_id, unnest(tickers) AS ticker, date FROM ${dated_runs})
JOIN ${published_snapshots} USING (ticker, date)
