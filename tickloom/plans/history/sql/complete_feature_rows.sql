SELECT * FROM ${table_volume_features} WHERE COLUMNS(*) IS NOT NULL
