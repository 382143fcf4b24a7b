WITH waiting AS (
    SELECT symbol, 'fetch' AS stage, reason, day FROM due_days
    UNION ALL
    SELECT symbol, 'features', reason, day FROM pending_days
), in_runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY symbol, stage, reason ORDER BY day))::INTEGER AS run FROM waiting
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, stage, reason, run) AS run_days FROM in_runs
)
SELECT symbol, stage, reason, count(*) AS pending_days, min(day) AS oldest_day, max(day) AS newest_day,
       max(run_days) AS longest_run
FROM measured GROUP BY ALL
