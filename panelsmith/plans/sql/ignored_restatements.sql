SELECT market, index_id, metric, freq, ticker, period_label, run_date, stored_value, fresh_value,
    (fresh_value - stored_value) / nullif(abs(stored_value), 0) AS relative_change
FROM merge_workings JOIN latest_run_members USING (market, index_id, ticker)
WHERE abs(fresh_value - stored_value) > 0.05::DOUBLE * abs(stored_value)
