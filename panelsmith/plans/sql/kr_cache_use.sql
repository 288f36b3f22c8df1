-- Each KR run that is not aborted, with what decides whether it falls back on the cache.
SELECT index_id, run_date, count(ticker) AS n_listed,
    index_id IN (SELECT index_id FROM kr_code_cache_load) AS has_cache,
    count(ticker) < 180 AS is_short
FROM listing_stops LEFT JOIN kr_listing_members USING (index_id, run_date)
WHERE NOT aborted
GROUP BY index_id, run_date
