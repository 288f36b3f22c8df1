SELECT index_id, run_date, ticker, reason, request_no, message
FROM us_universe JOIN us_failed_downloads USING (ticker, run_date)
