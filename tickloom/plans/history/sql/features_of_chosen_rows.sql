-- The features of a relation `chosen` of timed rows.
WITH changes AS (
    SELECT row_id, ticker, ts, volume, close / lag(close) OVER series AS growth,
           volume / nullif(lag(volume) OVER series, 0) - 1 AS volume_change
    FROM chosen
    WHERE ticker IS NOT NULL AND ts IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY ts, row_id DESC)
)
SELECT row_id, ticker, ts,
       CASE WHEN isfinite(growth) AND growth > 0 THEN ln(growth) END AS log_returns,
       volume, volume_change, lag(volume) OVER earlier AS lagged_volume,
       lag(volume_change) OVER earlier AS lagged_volume_change
FROM changes
WINDOW earlier AS (PARTITION BY ticker ORDER BY ts, row_id DESC)
