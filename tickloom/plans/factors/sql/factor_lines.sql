-- Every line below a file's header, with its fields as text.
WITH files AS (
    SELECT file_id, market, released, regexp_split_to_array(body, '\r?\n') AS lines,
           list_transform(string_split(lines[4], ','), lambda name: trim(name, ' ')) AS header
    FROM factor_files
), numbered AS (
    SELECT * EXCLUDE (lines), string_split(unnest(lines), ',') AS fields,
           CAST(generate_subscripts(lines, 1) AS INT) AS line_no
    FROM files
)
SELECT file_id, line_no, market, released, trim(fields[1], ' ') AS label,
       trim(fields[list_position(header, 'Mkt-RF')], ' ') AS mkt_rf,
       trim(fields[list_position(header, 'SMB')], ' ') AS smb,
       trim(fields[list_position(header, 'HML')], ' ') AS hml,
       trim(fields[list_position(header, 'RF')], ' ') AS rf
FROM numbered
WHERE line_no > 4
