WITH gaps AS (
    SELECT path_template, file_date AS last_seen,
           lead(file_date) OVER (PARTITION BY path_template ORDER BY file_date) AS next_seen
    FROM ${file_date_catalog}
), outages AS (
    SELECT path_template, CAST(min(day) AS DATE) AS file_date,
           CAST(max(day) AS DATE) AS last_missing, CAST(count(*) AS INT) AS missing_days
    FROM (SELECT *, unnest(range(last_seen + 1, next_seen, INTERVAL 1 DAY)) AS day FROM gaps)
    WHERE isodow(day) <= 5
    GROUP BY path_template, last_seen
)
SELECT path_template, file_date AS first_missing, last_missing, missing_days,
       ${filled_template} AS first_path
FROM outages
