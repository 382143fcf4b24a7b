WITH framed AS (
    SELECT symbol, open_time, close,
           list(close) OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS around
    FROM current_candles WHERE close IS NOT NULL
), centred AS (
    SELECT *, list_sort(around)[11] AS median_close FROM framed WHERE len(around) = 21
)
SELECT symbol, open_time, close, median_close, list_sort([abs(other - median_close) FOR other IN around])[11] AS mad
FROM centred WHERE abs(close - median_close) > greatest(10 * mad, 0.05::DOUBLE * abs(median_close))
