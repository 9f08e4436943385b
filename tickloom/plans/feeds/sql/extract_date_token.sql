SELECT path, nullif(regexp_extract(split_part(path, '/', -1), '\d{8}'), '') AS date_token
FROM file_listing
