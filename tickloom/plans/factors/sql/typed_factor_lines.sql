WITH numbers AS (
    SELECT file_id, line_no, market, released, label,
           TRY_CAST(COLUMNS(['mkt_rf', 'smb', 'hml', 'rf']) AS DOUBLE)
    FROM ${factor_lines}
)
SELECT file_id, line_no, market, released, label,
       CASE WHEN regexp_full_match(label, '\d{4}(0[1-9]|1[0-2])') AND label NOT LIKE '0000%'
           THEN CAST(try_strptime(label, '%Y%m') AS DATE) END AS date,
       CASE WHEN isfinite(mkt_rf) THEN mkt_rf / 100 END AS mkt_rf,
       CASE WHEN isfinite(smb) THEN smb / 100 END AS smb,
       CASE WHEN isfinite(hml) THEN hml / 100 END AS hml,
       CASE WHEN isfinite(rf) THEN rf END AS rf
FROM numbers
