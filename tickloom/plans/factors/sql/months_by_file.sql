SELECT * FROM ${factor_table}
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, date)
