SELECT market, index_id, metric, freq, ticker, period_label, run_date, cell_value
FROM stored_panel_load
JOIN (SELECT DISTINCT market, index_id, run_date FROM latest_run_members) USING (market, index_id)
ANTI JOIN latest_run_members USING (market, index_id, ticker)
WHERE cell_value IS NOT NULL
