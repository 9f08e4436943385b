WITH indexed AS (
    SELECT ticker, date,
           exp(sum(coalesce(log_return, 0)) OVER (PARTITION BY ticker ORDER BY date))
               AS total_return_index
    FROM ${measured_bars}
), peaks AS (
    SELECT *, max(total_return_index) OVER (PARTITION BY ticker ORDER BY date) AS peak_index,
           total_return_index / peak_index AS peak_ratio
    FROM indexed
)
SELECT *, min(peak_ratio) OVER (PARTITION BY ticker ORDER BY date) AS worst_ratio
FROM peaks
