SELECT 'US' AS market, index_id, run_date, ticker, reason FROM us_failures
UNION ALL
SELECT 'KR', index_id, run_date, ticker, reason FROM kr_failures
