WITH members AS (
    SELECT index_id, run_date, ticker, 'listing' AS origin
    FROM kr_cache_use JOIN kr_listing_members USING (index_id, run_date)
    WHERE NOT (has_cache AND is_short)
    UNION ALL
    SELECT index_id, run_date, ticker, 'cache'
    FROM kr_cache_use JOIN kr_code_cache_load USING (index_id)
    WHERE is_short
)
SELECT index_id, run_date, ticker,
    if(l.company_name <> '', l.company_name, coalesce(p.company_name, l.company_name))
        AS company_name,
    origin
FROM members
LEFT JOIN kr_listing_members l USING (index_id, run_date, ticker)
LEFT JOIN kr_company_names p USING (ticker, run_date)
