SELECT symbol, lower(bar_interval) AS bar_interval, step_ms IS NOT NULL AS interval_ok, step_ms,
       86400000 // step_ms AS bars_per_day, file_type, file_type IN ('parquet', 'csv') AS file_type_ok,
       longest_window IS NOT NULL AS windows_ok, (longest_window // 1440 + 1)::INTEGER AS lookback_days
FROM feed_settings
