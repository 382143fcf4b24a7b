SELECT symbol, open_time, close - lag(close, 1) OVER series AS MMT_1, close - lag(close, 20) OVER series AS MMT_20,
       close - lag(close, 1440) OVER series AS MMT_1440, volume - lag(volume, 20) OVER series AS volume_MMT_20
FROM current_candles WINDOW series AS (PARTITION BY symbol ORDER BY open_time)
