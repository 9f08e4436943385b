WITH files AS (
    SELECT * FROM ${listed_files}
), expected AS (
    SELECT path_template, file_date, ${filled_template} AS path
    FROM (SELECT DISTINCT path_template FROM range_requests), (SELECT DISTINCT file_date FROM files)
)
SELECT * FROM expected SEMI JOIN files USING (path, file_date)
