SELECT market, index_id, run_date, freq,
    year(period_end) || if(freq = 'Annual', '', 'Q' || quarter(period_end)) AS period_label,
    rank() OVER (PARTITION BY market, index_id, run_date, freq ORDER BY max(period_end))::INT
        AS label_pos,
    min(period_end) AS first_period_end, max(period_end) AS last_period_end,
    count(DISTINCT ticker) AS n_tickers
FROM run_members JOIN ratio_records USING (market, ticker, run_date)
GROUP BY 1, 2, 3, 4, 5
