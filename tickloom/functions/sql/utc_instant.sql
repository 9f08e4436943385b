-- An expression: the instant in the column date_text, as a UTC timestamp, or null.
CASE
    WHEN ${day_as_written} IS NULL THEN NULL
    WHEN length(trim(date_text, ' ')) <= 10 THEN CAST(${day_as_written} AS TIMESTAMP)
    WHEN length(trim(date_text, ' ')) = 19 THEN TRY_CAST(trim(date_text, ' ') AS TIMESTAMP)
    ELSE make_timestamp(epoch_us(TRY_CAST(trim(date_text, ' ') AS TIMESTAMPTZ)))
END
