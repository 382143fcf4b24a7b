SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY open_time, write_seq) AS series_pos, day, write_seq,
       * EXCLUDE (write_seq, symbol, file_day, day)
FROM stored_rows WHERE day BETWEEN DATE '2025-12-30' AND DATE '2026-01-01'
