WITH
-- Every feed with its defaults. step_ms is null for an invalid interval, and longest_window for unusable windows.
feed_settings AS (
    SELECT upper(symbol) AS symbol, bar_interval, start_day, end_day,
           coalesce(file_type, 'parquet') AS file_type,
           coalesce(min_bytes, 51200) AS min_bytes,
           CASE WHEN regexp_full_match(bar_interval, '[0-9]{1,6}[smhdSMHD]')
                THEN nullif(try_cast(left(bar_interval, -1) AS BIGINT), 0) * 1000
                     * CASE lower(right(bar_interval, 1)) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600
                            ELSE 86400 END
           END AS step_ms,
           CASE WHEN len(ma_windows) > 0 AND len(momentum_windows) > 0
                     AND list_count(ma_windows || momentum_windows) = len(ma_windows || momentum_windows)
                     AND list_min(ma_windows || momentum_windows) > 0
                THEN greatest(list_max(ma_windows || momentum_windows), 26)
           END AS longest_window
    FROM feeds
),
runnable_feeds AS (
    SELECT *, 86400000 // step_ms AS expected FROM feed_settings
    WHERE step_ms IS NOT NULL AND file_type IN ('parquet', 'csv')
),
calendar AS (
    SELECT *, epoch_ms(day::TIMESTAMP) AS start_time, epoch_ms(day::TIMESTAMP) + 86399999 AS end_time,
           strftime(day, 'raw/%Y/') || symbol || strftime(day, '_%Y%m%d.') || file_type AS file_path
    FROM (SELECT *, start_day + unnest(generate_series(0, end_day - start_day))::INTEGER AS day FROM runnable_feeds)
),
stored_rows AS (
    SELECT *, epoch_ms(open_time)::DATE AS day FROM candles
),
current_candles AS (
    SELECT * FROM stored_rows QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY write_seq DESC) = 1
),
stored_days AS (
    SELECT symbol, day, count(*) AS row_count, count(DISTINCT open_time) AS distinct_bars FROM stored_rows GROUP BY ALL
),
day_files AS (
    SELECT file_path, size_bytes, modified_at, parts.root AS root, parts.symbol AS symbol, parts.kind AS file_type,
           try_strptime(parts.stamp, '%Y%m%d')::DATE AS day
    FROM (
        SELECT *, regexp_extract(file_path, '^(raw|features)/([0-9]{4})/([A-Z0-9]+)_([0-9]{8})\.(parquet|csv)$',
                                 ['root', 'folder', 'symbol', 'stamp', 'kind']) AS parts
        FROM stored_files
    )
    WHERE day IS NOT NULL AND parts.folder = left(parts.stamp, 4) AND parts.folder <> '0000'
),
raw_days AS (SELECT * FROM day_files WHERE root = 'raw' AND file_type = 'parquet'),
feature_days AS (SELECT * FROM day_files WHERE root = 'features' AND file_type = 'parquet'),
due_days AS (
    SELECT calendar.*, size_bytes, if(size_bytes IS NULL, 'missing', 'undersized') AS reason
    FROM calendar LEFT JOIN day_files USING (file_path)
    WHERE size_bytes IS NULL OR size_bytes < min_bytes
),
pending_days AS (
    SELECT symbol, day, if(features.size_bytes IS NULL, 'missing', 'stale') AS reason,
           raw_days.size_bytes AS raw_bytes, features.size_bytes AS feature_bytes
    FROM raw_days LEFT JOIN feature_days features USING (symbol, day)
    WHERE features.size_bytes IS NULL OR 2 * features.size_bytes < raw_days.size_bytes
)
