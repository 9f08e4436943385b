SELECT path_template, min(file_date) AS first_date, max(file_date) AS last_date
FROM ${file_date_catalog}
GROUP BY path_template
