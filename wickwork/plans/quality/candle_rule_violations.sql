SELECT * FROM (
    SELECT symbol, open_time, unnest([
        CASE WHEN list_count([open, high, low, close, volume, close_time, quote_volume, num_trades, taker_buy_base,
                              taker_buy_quote]) < 10 THEN 'null_field' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price_not_positive' END,
        CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close THEN 'price_order' END,
        CASE WHEN least(volume, quote_volume, num_trades, taker_buy_base, taker_buy_quote) < 0
             THEN 'negative_amount' END,
        CASE WHEN taker_buy_base > volume OR taker_buy_quote > quote_volume THEN 'taker_exceeds_total' END,
        CASE WHEN open_time % step_ms <> 0 THEN 'off_grid' END,
        CASE WHEN close_time <> open_time + step_ms - 1 THEN 'bad_close_time' END
    ]) AS rule_name, write_seq
    FROM current_candles LEFT JOIN runnable_feeds USING (symbol)
)
WHERE rule_name IS NOT NULL
