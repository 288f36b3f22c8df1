-- The members of each index's last run; none if that run is aborted or empty.
SELECT * FROM run_members
SEMI JOIN (SELECT market, index_id, max(run_date) AS run_date FROM landed_runs GROUP BY ALL)
    USING (market, index_id, run_date)
