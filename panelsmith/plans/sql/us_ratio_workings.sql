SELECT ticker, run_date, freq, period_end,
    net_income, equity, assets, reported_eps, close_px, shares,
    net_income / nullif(equity, 0) AS roe,
    close_px * nullif(shares, 0) / nullif(equity, 0) AS pbr,
    close_px / nullif(eps * if(freq = 'Quarterly', 4, 1), 0) AS per,
    net_income / nullif(assets, 0) AS roa,
    eps
FROM (
    SELECT *, coalesce(reported_eps, net_income / nullif(shares, 0)) AS eps
    FROM us_period_quotes JOIN us_fundamentals USING (ticker, run_date, freq, period_end)
)
