SELECT file_id, line_no, market, date, mkt_rf, smb, hml, rf
FROM ${typed_factor_lines}
WHERE date IS NOT NULL AND line_no <= 4 + 1188
