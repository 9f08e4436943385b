WITH codes AS (
    SELECT list_id, count(*) AS uses, count(DISTINCT exchange_group) AS homes
    FROM ${zip_by_position}
    WHERE exchange_group IS NOT NULL AND exchange_code IS NOT NULL
    GROUP BY list_id, exchange_code
), lengths AS (
    SELECT list_id, coalesce(len(exchange_group), 0) AS g, coalesce(len(exchange_codes), 0) AS c
    FROM exchange_lists
)
SELECT list_id, CAST(least(g, c) AS INT) AS pairs, CAST(abs(g - c) AS INT) AS unpaired,
       CAST(least(g, c) - coalesce(sum(uses), 0) AS INT) AS null_pairs,
       CAST(coalesce(sum(uses - homes), 0) AS INT) AS repeated_pairs,
       CAST(count(*) FILTER (homes > 1) AS INT) AS conflicting_codes,
       pairs > 0 AND unpaired + null_pairs + repeated_pairs + conflicting_codes = 0 AS valid
FROM lengths
LEFT JOIN codes USING (list_id)
GROUP BY list_id, g, c
