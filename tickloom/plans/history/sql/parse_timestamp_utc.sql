SELECT row_id, date, ts FROM ${timed_history}
