SELECT path_template, count(*) AS files, min(file_date) AS first_date, max(file_date) AS last_date,
       count(*) FILTER (CAST(first_arrival AS DATE) > file_date) AS late_files,
       max(last_arrival) AS last_arrival
FROM ${file_date_catalog}
JOIN ${listed_files} USING (path, file_date)
GROUP BY path_template
