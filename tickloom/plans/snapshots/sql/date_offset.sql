SELECT run_id, date, date - 90 AS lookback_start FROM ${dated_runs}
