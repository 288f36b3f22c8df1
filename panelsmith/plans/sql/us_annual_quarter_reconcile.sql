SELECT ticker, run_date, period_end, net_income AS annual_income, ttm_income AS quarter_sum,
    abs(net_income - ttm_income) <= 0.001::DOUBLE * abs(net_income) AS agrees
FROM us_fundamentals JOIN us_trailing_income USING (ticker, run_date, freq, period_end)
WHERE freq = 'Annual' AND net_income IS NOT NULL AND n_quarters = 4
