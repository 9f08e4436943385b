SELECT file_id, line_no, mkt_rf, smb, hml FROM ${typed_factor_lines}
