SELECT ticker, run_date, period_end, n_quarters, ttm_income,
    ttm_income / nullif(shares, 0) AS ttm_eps, ttm_income / nullif(equity, 0) AS ttm_roe,
    ttm_income / nullif(assets, 0) AS ttm_roa, close_px / nullif(ttm_eps, 0) AS ttm_per
FROM us_ratio_workings JOIN us_trailing_income USING (ticker, run_date, freq, period_end)
WHERE freq = 'Quarterly'
