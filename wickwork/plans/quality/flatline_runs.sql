WITH priced AS (
    SELECT symbol, open_time, num_trades, CASE WHEN high = low AND low = close THEN close END AS price
    FROM current_candles
), in_runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time)
              - row_number() OVER (PARTITION BY symbol, price ORDER BY open_time) AS run
    FROM priced
)
SELECT symbol, min(open_time) AS start_time, max(open_time) AS end_time, count(*) AS bar_count, price,
       count(*) FILTER (num_trades > 0) AS traded_bars
FROM in_runs WHERE price IS NOT NULL GROUP BY symbol, price, run HAVING count(*) >= 10
