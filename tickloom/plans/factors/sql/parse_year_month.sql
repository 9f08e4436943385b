SELECT file_id, line_no, label, date FROM ${typed_factor_lines}
