SELECT row_id, date, day FROM ${dated_lines}
