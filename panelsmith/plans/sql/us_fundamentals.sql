SELECT ticker, run_date, freq, period_end,
    max(amount) FILTER (measure = 'net_income') AS net_income,
    max(amount) FILTER (measure = 'equity') AS equity,
    max(amount) FILTER (measure = 'assets') AS assets,
    max(amount) FILTER (measure = 'reported_eps') AS reported_eps
FROM statement_items_chosen ANTI JOIN us_failed_downloads USING (ticker, run_date)
GROUP BY ALL
