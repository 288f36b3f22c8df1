WITH members AS (
    SELECT market, index_id, run_date, count(*) AS n FROM run_members GROUP BY ALL
), failed AS (
    SELECT market, index_id, run_date, count(*) AS n FROM run_failures GROUP BY ALL
), records AS (
    SELECT market, index_id, run_date,
        count(*) FILTER (freq = 'Annual') AS annual,
        count(*) FILTER (freq = 'Quarterly') AS quarterly
    FROM run_members JOIN ratio_records USING (market, ticker, run_date)
    GROUP BY ALL
)
SELECT market, index_id, run_date, aborted, coalesce(members.n, 0) AS n_members,
    coalesce(annual, 0) AS n_annual, coalesce(quarterly, 0) AS n_quarterly,
    coalesce(failed.n, 0) AS n_failed
FROM landed_runs
LEFT JOIN members USING (market, index_id, run_date)
LEFT JOIN failed USING (market, index_id, run_date)
LEFT JOIN records USING (market, index_id, run_date)
