WITH seen AS (
    SELECT DATE '2015-01-02' AS as_of, * FROM ${typed_lines}
    WHERE date BETWEEN as_of - 90 AND as_of AND file_date BETWEEN as_of - 90 AND as_of
)
SELECT * EXCLUDE (as_of, row_id, file_date)
FROM ${measures_of_seen_lines}
WHERE date = as_of
