-- Each run that has members, with the one before it.
SELECT *, lag(run_date) OVER (PARTITION BY market, index_id ORDER BY run_date) AS previous_run_date
FROM (SELECT DISTINCT market, index_id, run_date FROM run_members)
QUALIFY previous_run_date IS NOT NULL
