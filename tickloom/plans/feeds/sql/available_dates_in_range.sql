WITH judged AS (
    SELECT *, first_day < DATE '2000-01-03' OR last_day > last_date AS outside,
           CASE
               WHEN path_template IS NULL OR first_day IS NULL OR last_day IS NULL
                   THEN 'bad_request'
               WHEN last_date IS NULL THEN 'no_files'
               WHEN outside AND on_out_of_bounds = 'raise' THEN 'raised'
               WHEN outside AND coalesce(on_out_of_bounds, 'warn') = 'warn' THEN 'warned'
               ELSE 'ok'
           END AS status
    FROM ${dated_requests}
    LEFT JOIN ${date_bounds} USING (path_template)
)
SELECT range_id, status, first_date, last_date, file_date, path
FROM judged
LEFT JOIN ${file_date_catalog} files
    ON files.path_template = judged.path_template AND status IN ('ok', 'warned')
    AND file_date BETWEEN first_day AND last_day
