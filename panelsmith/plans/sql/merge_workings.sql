SELECT market, index_id, metric, freq, ticker, period_label,
    s.cell_value AS stored_value, o.cell_value AS fresh_value,
    coalesce(s.cell_value, o.cell_value) AS cell_value
FROM latest_run_members
JOIN merged_labels USING (market, index_id)
LEFT JOIN stored_panel_load s USING (market, index_id, metric, freq, ticker, period_label)
LEFT JOIN offered_cells o USING (market, index_id, metric, freq, ticker, period_label)
