WITH priced AS (
    SELECT symbol, open_time, close, max(close) OVER (PARTITION BY symbol ORDER BY open_time) AS peak
    FROM current_candles WHERE close > 0
), troughs AS (
    SELECT symbol, 1 - close / peak AS max_drawdown, peak AS peak_close, open_time AS trough_time
    FROM priced QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - close / peak DESC, open_time) = 1
)
SELECT symbol, max_drawdown, min(open_time) FILTER (close = peak_close) AS peak_time, peak_close, trough_time,
       min(open_time) FILTER (open_time > trough_time AND close >= peak_close) AS recovery_time
FROM troughs JOIN priced USING (symbol) GROUP BY symbol, max_drawdown, peak_close, trough_time
