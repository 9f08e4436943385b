-- One row per feature row and feature, with the row's log return beside it.
SELECT row_id,
       unnest(['log_returns', 'volume', 'lagged_volume', 'volume_change', 'lagged_volume_change'])
           AS feature,
       ticker, ts, log_returns,
       unnest([log_returns, volume, lagged_volume, volume_change, lagged_volume_change]) AS value
FROM ${table_volume_features}
