SELECT index_id, run_date, ticker, page_no, company_name
FROM listing_links JOIN listing_pages_read USING (index_id, run_date, page_no)
QUALIFY row_number() OVER (PARTITION BY index_id, run_date, ticker ORDER BY page_no, position) = 1
