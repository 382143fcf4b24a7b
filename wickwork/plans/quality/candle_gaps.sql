WITH slots AS (
    SELECT DISTINCT symbol, step_ms, floor(open_time / step_ms)::BIGINT AS slot
    FROM candles JOIN runnable_feeds USING (symbol)
)
SELECT symbol, (slot + 1) * step_ms AS gap_start, next_slot * step_ms AS gap_end, next_slot - slot - 1 AS missing_bars
FROM (SELECT *, lead(slot) OVER (PARTITION BY symbol ORDER BY slot) AS next_slot FROM slots)
WHERE next_slot > slot + 1
