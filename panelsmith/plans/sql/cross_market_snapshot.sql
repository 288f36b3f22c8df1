SELECT market, ticker, period_end, run_date,
    roe * if(market = 'US', 100, 1) AS roe_pct, roa * if(market = 'US', 100, 1) AS roa_pct,
    pbr, per, eps
FROM ratio_records
WHERE freq = 'Annual' AND coalesce(roe, pbr, per, roa, eps) IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY market, ticker ORDER BY period_end DESC, run_date DESC, record_no) = 1
