WITH judged AS (
    SELECT run_id,
           CASE
               WHEN date IS NULL THEN 'unreadable date'
               WHEN coalesce(list_count(tickers), 0) = 0 THEN 'no tickers'
               WHEN date > (SELECT max(file_date) FROM daily_prices)
                   THEN 'dated after the last file'
           END AS problem
    FROM ${dated_runs}
)
SELECT run_id, file_date, problem
FROM snapshot_runs
JOIN judged USING (run_id)
WHERE problem IS NOT NULL
