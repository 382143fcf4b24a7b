SELECT symbol, day, if(found = 0, 'no_data', 'incomplete') AS alert, found AS row_count, expected,
       found / nullif(expected, 0) AS ratio
FROM (SELECT *, coalesce(row_count, 0) AS found FROM calendar LEFT JOIN stored_days USING (symbol, day))
WHERE found = 0 OR 100 * found < 99 * expected
