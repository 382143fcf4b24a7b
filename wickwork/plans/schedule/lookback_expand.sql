SELECT targets.symbol, targets.day AS target_day, open_time, close, loaded.day < targets.day AS is_warm_up
FROM pending_days targets
JOIN current_candles loaded ON loaded.symbol = targets.symbol AND loaded.day BETWEEN targets.day - 1 AND targets.day
