SELECT market, index_id, metric, freq, ticker, period_label, cell_value
FROM (SELECT DISTINCT market, index_id, metric, freq, period_label FROM stored_panel_load)
JOIN current_members USING (market, index_id)
LEFT JOIN stored_panel_load USING (market, index_id, metric, freq, ticker, period_label)
