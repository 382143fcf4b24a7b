SELECT symbol || strftime(file_day, '_%Y%m%d.parquet') AS file_name, symbol, file_day AS day, count(*) AS row_count,
       min(open_time) AS first_open_time, max(open_time) AS last_open_time,
       count(*) FILTER (stored_rows.day <> file_day) AS outside_rows, true AS has_bytes
FROM stored_rows WHERE regexp_full_match(symbol, '[A-Z0-9]+') GROUP BY symbol, file_day
