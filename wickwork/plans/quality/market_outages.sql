WITH heard AS (
    SELECT DISTINCT symbol, floor(open_time / 3600000)::BIGINT AS slot, true AS has_rows
    FROM candles JOIN runnable_feeds USING (symbol) WHERE step_ms <= 3600000
), active AS (
    SELECT symbol, unnest(generate_series(min(slot), max(slot))) AS slot FROM heard GROUP BY symbol
), outages AS (
    SELECT slot, count(*) AS active_symbols, count(*) - count(has_rows) AS silent_symbols,
           slot - row_number() OVER (ORDER BY slot) AS run
    FROM active LEFT JOIN heard USING (symbol, slot)
    GROUP BY slot HAVING active_symbols >= 3 AND 5 * silent_symbols >= 4 * active_symbols
)
SELECT slot * 3600000 AS hour_start, active_symbols, silent_symbols,
       min(slot) OVER (PARTITION BY run) * 3600000 AS outage_start
FROM outages
