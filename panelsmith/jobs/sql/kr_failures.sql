SELECT DISTINCT index_id, run_date, ticker, company_name,
    CASE WHEN coalesce(s.http_status >= 400, true) THEN 'summary_request'
        WHEN table_no IS NULL THEN 'no_summary_table'
        WHEN coalesce(c.http_status >= 400, true) THEN 'chart_request' END AS reason,
    if(reason = 'chart_request', c.http_status, s.http_status) AS http_status
FROM kr_universe
LEFT JOIN summary_pages s USING (ticker, run_date)
LEFT JOIN kr_summary_table_pick USING (ticker, run_date)
LEFT JOIN chart_pages c USING (ticker, run_date)
WHERE reason IS NOT NULL
