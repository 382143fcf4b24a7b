SELECT symbol, year(day)::INTEGER AS day_year, symbol || strftime(day, '_%Y%m%d') AS day_label,
       * EXCLUDE (write_seq, symbol, file_day, day)
FROM current_candles
