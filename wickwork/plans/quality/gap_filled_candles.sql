WITH on_grid AS (
    SELECT current_candles.*, step_ms FROM current_candles JOIN runnable_feeds USING (symbol)
    WHERE close IS NOT NULL AND open_time % step_ms = 0
), slots AS (
    SELECT symbol, unnest(generate_series(min(open_time), max(open_time), step_ms)) AS slot
    FROM on_grid GROUP BY symbol, day, step_ms
), matched AS (
    SELECT slots.*, open, high, low, close, volume, slot > open_time AS is_filled
    FROM slots ASOF JOIN on_grid ON slots.symbol = on_grid.symbol AND slot >= open_time
)
SELECT symbol, slot AS open_time, if(is_filled, close, open) AS open, if(is_filled, close, high) AS high,
       if(is_filled, close, low) AS low, close, if(is_filled, 0, volume) AS volume, is_filled
FROM matched
