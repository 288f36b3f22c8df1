WITH listed AS (
    SELECT index_id, run_date, ticker FROM kr_listing_members
), cached AS (
    SELECT index_id, run_date, ticker FROM kr_cache_use JOIN kr_code_cache_load USING (index_id)
), differences AS (
    SELECT *, 'listing' AS found_in FROM (FROM listed EXCEPT FROM cached)
    UNION ALL
    SELECT *, 'cache' FROM (FROM cached EXCEPT FROM listed)
)
SELECT index_id, run_date, ticker, found_in, n_listed, is_short AS cache_used
FROM differences JOIN kr_cache_use USING (index_id, run_date)
WHERE has_cache
