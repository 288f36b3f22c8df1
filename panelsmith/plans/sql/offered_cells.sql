-- The fresh cells that each index's last run receives.
SELECT * FROM latest_run_members JOIN fresh_panel_cells USING (market, ticker, run_date)
