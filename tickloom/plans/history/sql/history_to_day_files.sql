WITH dated AS (
    SELECT *, ${day_as_written} AS file_date FROM (SELECT *, date AS date_text FROM price_history)
)
SELECT file_date, strftime(file_date, 'prices/%Y/%m/%Y%m%d.prices.csv.gz') AS path,
       count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       CAST(sum(volume) AS BIGINT) AS volume
FROM dated
WHERE file_date IS NOT NULL
GROUP BY file_date
