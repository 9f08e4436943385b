-- Every history row with its instant, and with a finite close or none.
SELECT row_id, date, ticker, country, ${utc_instant} AS ts,
       CASE WHEN isfinite(close) THEN close END AS close, volume
FROM (SELECT *, date AS date_text FROM price_history)
