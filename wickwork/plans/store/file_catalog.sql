SELECT file_path,
       CASE WHEN day IS NOT NULL THEN 'day_file' WHEN ends_with(file_path, '.tmp') THEN 'temporary' ELSE 'stray' END
           AS kind,
       root, symbol, day, file_type, stored_files.size_bytes
FROM stored_files LEFT JOIN day_files USING (file_path)
