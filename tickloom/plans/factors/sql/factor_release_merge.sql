SELECT market, date, file_id, mkt_rf, smb, hml, rf,
       CAST(count(*) OVER listings AS INT) AS releases,
       count(DISTINCT (mkt_rf, smb, hml, rf)) OVER listings > 1 AS restated
FROM ${months_by_file}
JOIN (SELECT file_id, released FROM factor_files) USING (file_id)
WINDOW listings AS (PARTITION BY market, date)
QUALIFY row_number() OVER (listings ORDER BY released DESC, file_id DESC) = 1
