SELECT run_id, ${day_as_written} AS date, tickers, output_directory
FROM (SELECT *, file_date AS date_text FROM snapshot_runs)
