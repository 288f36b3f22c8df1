-- The members of each index's last run that has any.
SELECT * FROM run_members QUALIFY run_date = max(run_date) OVER (PARTITION BY market, index_id)
