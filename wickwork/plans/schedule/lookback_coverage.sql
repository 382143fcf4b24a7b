WITH targets AS (
    SELECT symbol, day, longest_window, (longest_window // 1440 + 1)::INTEGER AS lookback_days,
           day - lookback_days AS lookback_start, distinct_bars AS day_rows
    FROM stored_days JOIN feed_settings USING (symbol) WHERE longest_window IS NOT NULL
), loaded AS (
    SELECT targets.*, coalesce(sum(earlier.distinct_bars), 0)::BIGINT AS lookback_rows, count(earlier.day) AS days_found
    FROM targets LEFT JOIN stored_days earlier
        ON earlier.symbol = targets.symbol AND earlier.day >= lookback_start AND earlier.day < targets.day
    GROUP BY ALL
)
SELECT *, lookback_rows >= longest_window AS is_warm FROM loaded
