WITH items AS (
    SELECT ticker, run_date, freq,
        max(item) FILTER (measure = 'reported_eps') AS eps_item,
        max(item) FILTER (measure = 'equity') AS equity_item
    FROM statement_items_chosen GROUP BY ALL
)
SELECT ticker, run_date, freq, period_end, eps_item, equity_item,
    CASE WHEN reported_eps IS NOT NULL THEN 'reported' WHEN eps IS NOT NULL THEN 'computed'
        ELSE 'missing' END AS eps_origin,
    CASE WHEN close_px IS NULL THEN 'no_close' WHEN eps IS NULL THEN 'no_eps'
        WHEN eps = 0 THEN 'zero_eps' ELSE 'ok' END AS per_status,
    CASE WHEN close_px IS NULL THEN 'no_close' WHEN shares IS NULL THEN 'no_shares'
        WHEN shares = 0 THEN 'zero_shares' WHEN equity IS NULL THEN 'no_equity'
        WHEN equity = 0 THEN 'zero_equity' ELSE 'ok' END AS pbr_status
FROM us_ratio_workings JOIN items USING (ticker, run_date, freq)
