SELECT ticker, run_date, freq, period_end,
    row_number() OVER (PARTITION BY ticker, run_date, freq ORDER BY period_end)::INT AS period_no,
    year(period_end) || if(freq = 'Annual', '', 'Q' || quarter(period_end)) AS period_label,
    freq = 'Annual' AND period_end >= DATE '2022-01-01'
        OR freq = 'Quarterly' AND period_end >= DATE '2024-10-01' AS gets_ratios
FROM us_fundamentals
