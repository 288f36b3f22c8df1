WITH attempts AS (
    SELECT market, ticker, run_date, count(*) AS n_indexes, max(reason) AS reason
    FROM run_members LEFT JOIN run_failures USING (market, index_id, run_date, ticker)
    GROUP BY ALL
)
SELECT market, ticker, max(run_date) AS last_run_date, arg_max(reason, run_date) AS reason,
    arg_max(n_indexes, run_date) AS n_indexes, count(*) AS n_failed_runs,
    min(run_date) AS failing_since
FROM attempts a
WHERE NOT EXISTS (
    FROM attempts b
    WHERE (b.market, b.ticker) = (a.market, a.ticker) AND b.run_date >= a.run_date
        AND b.reason IS NULL
)
GROUP BY ALL
