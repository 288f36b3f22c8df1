-- The runs that have members, numbered from 1 within their index.
SELECT market, index_id, run_date,
    row_number() OVER (PARTITION BY market, index_id ORDER BY run_date)::INT AS release_no
FROM (SELECT DISTINCT market, index_id, run_date FROM run_members)
