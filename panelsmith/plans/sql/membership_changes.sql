WITH later AS (
    SELECT market, index_id, run_date, ticker, previous_run_date
    FROM run_pairs JOIN run_members USING (market, index_id, run_date)
), earlier AS (
    SELECT market, index_id, p.run_date, ticker, previous_run_date
    FROM run_pairs p JOIN run_members m USING (market, index_id)
    WHERE m.run_date = previous_run_date
)
SELECT *, 'entered' AS movement FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'departed' FROM (FROM earlier EXCEPT FROM later)
