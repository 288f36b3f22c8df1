SELECT f.ticker, f.run_date, col_no, section, period_end,
    f.roa AS reported_roa, net_income, assets,
    coalesce(f.roa, net_income / nullif(assets, 0) * 100) AS roa,
    f.per AS reported_per, trade_date, close_px, eps,
    coalesce(f.per, close_px / nullif(eps * if(section LIKE '%Net Quarter%', 4, 1), 0)) AS per
FROM kr_reported_figures f
SEMI JOIN (FROM chart_pages WHERE http_status < 400) USING (ticker, run_date)
ASOF LEFT JOIN kr_daily_closes c
    ON f.ticker = c.ticker AND f.run_date = c.run_date AND period_end >= trade_date
