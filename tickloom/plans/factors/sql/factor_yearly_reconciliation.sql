WITH years AS (
    SELECT * FROM ${typed_factor_lines}
    WHERE regexp_full_match(label, '\d{4}')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, label)
), yearly AS (
    SELECT file_id, TRY_CAST(label AS INT) AS year, unnest(['mkt_rf', 'smb', 'hml']) AS factor,
           unnest([mkt_rf, smb, hml]) AS reported
    FROM years
), monthly AS (
    SELECT file_id, year(date) AS year, unnest(['mkt_rf', 'smb', 'hml']) AS factor,
           unnest([mkt_rf, smb, hml]) AS value
    FROM ${months_by_file}
)
SELECT file_id, yearly.year, factor, reported, CAST(count(value) AS INT) AS months,
       CASE WHEN count(value) = 12 THEN product(1 + value) - 1 END AS compounded,
       reported - compounded AS gap
FROM yearly
LEFT JOIN monthly USING (file_id, year, factor)
GROUP BY file_id, yearly.year, factor, reported
