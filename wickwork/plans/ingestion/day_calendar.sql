SELECT symbol, day, file_path, start_time, end_time, expected FROM calendar
