WITH entries AS (
    SELECT symbol, file_day AS day, 'before' AS kind FROM candles
    UNION ALL SELECT symbol, day, 'after' FROM current_candles
    UNION ALL SELECT symbol, day, 'in' FROM current_candles WHERE day <> file_day
    UNION ALL SELECT symbol, file_day, 'out' FROM current_candles WHERE day <> file_day
), counted AS (
    SELECT symbol, day, count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'after') AS rows_after,
           count(*) FILTER (kind = 'in') AS moved_in, count(*) FILTER (kind = 'out') AS moved_out
    FROM entries GROUP BY ALL
)
SELECT *, rows_before + moved_in - moved_out - rows_after AS removed, moved_in + moved_out + removed > 0 AS changed
FROM counted
