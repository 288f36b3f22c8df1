SELECT 'US' AS market, ticker, run_date, freq, period_end,
    (period_end - DATE '1970-01-01')::INT AS record_no, roe, pbr, per, roa, eps
FROM us_ratios
UNION ALL
SELECT 'KR', ticker, run_date, freq, period_end, col_no, roe, pbr, per, roa, eps FROM kr_ratios
