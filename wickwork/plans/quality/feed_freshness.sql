WITH latest AS (
    SELECT symbol, step_ms, epoch_ms(TIMESTAMP '2026-01-02 00:05:00') AS checked,
           max(open_time) FILTER (open_time < epoch_ms(TIMESTAMP '2026-01-02 00:05:00')) AS last_open_time
    FROM runnable_feeds LEFT JOIN candles USING (symbol)
    WHERE DATE '2026-01-02' BETWEEN start_day AND end_day GROUP BY symbol, step_ms
)
SELECT symbol, last_open_time,
       CASE WHEN last_open_time IS NOT NULL
            THEN greatest(checked // step_ms - floor(last_open_time / step_ms)::BIGINT - 1, 0) END AS bars_behind,
       CASE WHEN bars_behind = 0 THEN 'fresh' WHEN bars_behind > 0 THEN 'behind' ELSE 'never' END AS status
FROM latest
