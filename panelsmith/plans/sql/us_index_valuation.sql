WITH companies AS (
    SELECT * FROM us_ratio_workings
    JOIN us_period_calendar USING (ticker, run_date, freq, period_end)
    WHERE close_px > 0 AND shares > 0 AND net_income IS NOT NULL AND equity IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ticker, run_date, freq, period_label ORDER BY period_end) = 1
)
SELECT index_id, run_date, freq, period_label, count(*) AS n_companies,
    sum(close_px * shares) AS market_cap,
    market_cap / nullif(sum(equity), 0) AS index_pbr,
    sum(net_income) / nullif(sum(equity), 0) AS index_roe,
    market_cap / nullif(sum(net_income) * if(freq = 'Quarterly', 4, 1), 0) AS index_per
FROM us_universe JOIN companies USING (ticker, run_date)
GROUP BY 1, 2, 3, 4
