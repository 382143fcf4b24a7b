SELECT symbol, day, file_name, reason, raw_bytes, feature_bytes, row_number() OVER (ORDER BY file_name) AS work_order
FROM (SELECT *, symbol || strftime(day, '_%Y%m%d.parquet') AS file_name FROM pending_days)
