SELECT list_id,
       CAST(row_number() OVER (PARTITION BY list_id ORDER BY min(position)) AS INT) AS group_order,
       exchange_group,
       string_agg(coalesce(CAST(exchange_code AS VARCHAR), 'null'), ',' ORDER BY position) AS codes,
       CAST(count(*) AS INT) AS code_count
FROM ${zip_by_position}
GROUP BY list_id, exchange_group
