WITH day_ends AS (
    SELECT day, close, CASE WHEN count(close) OVER recent = 50 THEN avg(close) OVER recent END AS average,
           close - lag(close, 20) OVER (PARTITION BY symbol ORDER BY open_time) AS momentum
    FROM current_candles WINDOW recent AS (PARTITION BY symbol ORDER BY open_time ROWS 49 PRECEDING)
    QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol, day)
), days AS (
    SELECT day, count(*) AS symbol_count, count(average) AS with_average,
           count(*) FILTER (close - average > 1e-9 * abs(average)) AS above_average,
           count(*) FILTER (momentum > 0) AS rising, count(*) FILTER (momentum < 0) AS falling
    FROM day_ends GROUP BY day
)
SELECT *, (sum(rising - falling) OVER (ORDER BY day))::BIGINT AS breadth_line FROM days
