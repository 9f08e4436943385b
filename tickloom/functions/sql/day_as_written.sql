-- An expression: the day in the column date_text, or null if it is unreadable.
CASE
    WHEN trim(date_text, ' ') LIKE '0000%' THEN NULL
    WHEN regexp_full_match(trim(date_text, ' '), '\d{8}')
        THEN CAST(try_strptime(trim(date_text, ' '), '%Y%m%d') AS DATE)
    WHEN regexp_full_match(
        trim(date_text, ' '),
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    ) THEN TRY_CAST(left(trim(date_text, ' '), 10) AS DATE)
END
