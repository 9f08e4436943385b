WITH last_runs AS (
    SELECT * FROM ${dated_runs}
    WHERE output_directory IS NOT NULL AND date IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY output_directory, date)
), on_time AS (
    SELECT DISTINCT ticker, date FROM ${typed_lines} WHERE file_date BETWEEN date - 90 AND date
)
SELECT output_directory, last_runs.date, run_id, count(ticker) AS row_count,
       coalesce(string_agg(ticker, ',' ORDER BY ticker), '') AS tickers
FROM last_runs
LEFT JOIN on_time ON on_time.date = last_runs.date AND list_contains(last_runs.tickers, ticker)
GROUP BY ALL
