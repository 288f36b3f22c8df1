SELECT ticker, run_date, col_no, section, freq, period_end,
    max(number) FILTER (figure = 'roe') AS roe,
    max(number) FILTER (figure = 'pbr') AS pbr,
    max(number) FILTER (figure = 'per') AS per,
    max(number) FILTER (figure = 'roa') AS roa,
    max(number) FILTER (figure = 'eps') AS eps,
    max(number) FILTER (figure = 'net_income') AS net_income,
    max(number) FILTER (figure = 'assets') AS assets
FROM summary_headings LEFT JOIN summary_readings USING (ticker, run_date, col_no)
WHERE freq IS NOT NULL AND period_end IS NOT NULL AND NOT is_estimate
GROUP BY ALL
