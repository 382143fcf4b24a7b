WITH days AS (
    SELECT symbol AS feed, strftime(day, '%Y-%m') AS period, expected, distinct_bars
    FROM calendar LEFT JOIN stored_days USING (symbol, day)
)
SELECT ['symbol_month', 'symbol', 'month', 'total'][1 + grouping(feed, period)] AS grain,
       coalesce(feed, '*') AS symbol, coalesce(period, '*') AS year_month, count(*) AS calendar_days,
       count(*) - count(distinct_bars) AS empty_days, sum(expected)::BIGINT AS expected_bars,
       coalesce(sum(distinct_bars), 0)::BIGINT AS stored_bars, stored_bars / nullif(expected_bars, 0) AS coverage
FROM days GROUP BY CUBE (feed, period) HAVING count(*) > 0
