-- Every run of both markets, and whether it is aborted.
SELECT DISTINCT 'US' AS market, index_id, run_date,
    NOT EXISTS (
        FROM page_table_cells c
        WHERE (kind, owner, c.run_date, table_no) = ('symbol', index_id::VARCHAR, p.run_date, 0)
            AND headers[1] = 'Symbol'
    ) AS aborted
FROM symbol_pages p
UNION ALL
SELECT 'KR', index_id, run_date, aborted FROM listing_stops
