SELECT stored_days.*, expected, row_count / nullif(expected, 0) AS ratio
FROM stored_days JOIN runnable_feeds USING (symbol)
