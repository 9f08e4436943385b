WITH entries AS (
    SELECT list_id, group_order, to_json(exchange_group) || ':[' || codes || ']' AS entry
    FROM ${exchange_group_codes}
    WHERE exchange_group IS NOT NULL
)
SELECT list_id, concat('{', string_agg(entry, ',' ORDER BY group_order), '}') AS groups
FROM exchange_lists
LEFT JOIN entries USING (list_id)
GROUP BY list_id
