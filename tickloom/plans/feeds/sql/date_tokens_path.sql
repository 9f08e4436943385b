WITH starts AS (
    SELECT range_id, path_template, last_day, ${filled_template} AS start_path
    FROM (SELECT *, first_day AS file_date FROM ${dated_requests})
)
SELECT range_id, start_path, ${filled_template} AS end_path
FROM (SELECT *, last_day AS file_date FROM starts)
