SELECT 'US' AS market, index_id, run_date, ticker FROM us_universe
UNION ALL
SELECT 'KR', index_id, run_date, ticker FROM kr_universe
