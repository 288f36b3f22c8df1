SELECT market, index_id, metric, freq, ticker, period_label, cell_value
FROM panel_releases
SEMI JOIN current_members USING (market, index_id, run_date)
