-- An expression: the column path_template with its tokens filled from the column file_date.
replace(replace(replace(replace(path_template,
    '{YYYY}', strftime(file_date, '%Y')),
    '{MM}', strftime(file_date, '%m')),
    '{DD}', strftime(file_date, '%d')),
    '{YYYYMMDD}', strftime(file_date, '%Y%m%d'))
