SELECT path, date_text AS date_token, file_date, path_template,
       CASE
           WHEN date_text IS NULL THEN 'no_date'
           WHEN file_date IS NULL THEN 'bad_date'
           WHEN path_template IS NULL THEN 'stray'
           ELSE 'dated'
       END AS status,
       last_arrival AS modified_at
FROM ${listed_files}
LEFT JOIN (
    SELECT path, min(path_template) AS path_template FROM ${file_date_catalog} GROUP BY path
) USING (path)
