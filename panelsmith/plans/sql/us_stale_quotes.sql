SELECT ticker, run_date, freq, period_end,
    (period_end - close_ts::DATE)::INT AS close_age_days,
    (period_end - shares_ts::DATE)::INT AS shares_age_days,
    (close_age_days > 7) IS TRUE AS stale_close, (shares_age_days > 180) IS TRUE AS stale_shares
FROM us_period_quotes
WHERE stale_close OR stale_shares
