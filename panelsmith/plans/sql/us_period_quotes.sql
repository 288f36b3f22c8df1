SELECT p.ticker, run_date, freq, period_end,
    c.local_ts AS close_ts, close_px, s.local_ts AS shares_ts, shares
FROM us_period_calendar p
ASOF LEFT JOIN us_close_history c ON p.ticker = c.ticker AND period_end::TIMESTAMP >= c.local_ts
ASOF LEFT JOIN us_share_history s ON p.ticker = s.ticker AND period_end::TIMESTAMP >= s.local_ts
WHERE gets_ratios
