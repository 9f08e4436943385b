WITH paths AS (
    SELECT path, nullif(regexp_extract(split_part(path, '/', -1), '\d{8}'), '') AS date_text,
           make_timestamp(epoch_us(min(modified_at))) AS first_arrival,
           make_timestamp(epoch_us(max(modified_at))) AS last_arrival
    FROM file_listing
    WHERE size_bytes IS DISTINCT FROM 0
    GROUP BY path
)
SELECT *, ${day_as_written} AS file_date FROM paths
