SELECT symbol, day, file_path, reason, size_bytes, start_time, end_time FROM due_days
