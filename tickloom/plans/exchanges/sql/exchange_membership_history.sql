WITH editions AS (
    SELECT publisher, published, max(list_id) AS list_id, row_number() OVER series AS edition,
           lead(published) OVER series AS replaced
    FROM exchange_lists
    GROUP BY publisher, published
    WINDOW series AS (PARTITION BY publisher ORDER BY published)
), listings AS (
    SELECT *, edition - row_number() OVER (
               PARTITION BY publisher, exchange_group, exchange_code ORDER BY edition
           ) AS stay
    FROM editions
    JOIN (SELECT DISTINCT * EXCLUDE (position) FROM ${zip_by_position}) USING (list_id)
    WHERE exchange_group IS NOT NULL AND exchange_code IS NOT NULL
)
SELECT publisher, exchange_group, exchange_code, min(published) AS valid_from,
       CASE WHEN count(replaced) = count(*) THEN max(replaced) END AS valid_to
FROM listings
GROUP BY publisher, exchange_group, exchange_code, stay
