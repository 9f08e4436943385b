SELECT list_id, CAST(place AS INT) AS position, exchange_group[place + 1] AS exchange_group,
       exchange_codes[place + 1] AS exchange_code
FROM (SELECT *, unnest(range(len(exchange_group))) AS place FROM exchange_lists)
WHERE place < len(exchange_codes)
