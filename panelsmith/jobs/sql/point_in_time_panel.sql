SELECT market, index_id, m.run_date, ticker, metric, freq, period_label,
    arg_max(cell_value, f.run_date) AS cell_value,
    max(f.run_date) AS value_run_date, min(f.run_date) AS first_run_date,
    period_label = max(period_label) OVER (
        PARTITION BY market, index_id, m.run_date, ticker, metric, freq
    ) AS is_newest
FROM run_members m JOIN fresh_panel_cells f USING (market, ticker)
WHERE f.run_date <= m.run_date AND cell_value IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
