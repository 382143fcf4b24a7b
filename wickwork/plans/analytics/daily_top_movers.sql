WITH closes AS (
    SELECT symbol, day, arg_max(close, open_time) AS day_close FROM current_candles WHERE close > 0 GROUP BY ALL
), moves AS (
    SELECT closes.*, closes.day_close / earlier.day_close - 1 AS day_return,
           if(day_return > 0, 'gainer', 'loser') AS side
    FROM closes JOIN closes earlier ON earlier.symbol = closes.symbol AND earlier.day = closes.day - 1
)
SELECT day, side, (row_number() OVER (PARTITION BY day, side ORDER BY abs(day_return) DESC, symbol))::INTEGER AS place,
       symbol, day_close, day_return
FROM moves WHERE day_return <> 0 QUALIFY place <= 10
