SELECT market, index_id, metric, freq, ticker,
    rank() OVER (PARTITION BY market, index_id, metric, freq ORDER BY ticker)::INT AS row_pos,
    list(period_label ORDER BY place) AS period_labels,
    list(cell_value ORDER BY place) AS cell_values
FROM (SELECT DISTINCT market, index_id, metric, freq, ticker FROM stored_panel_load)
JOIN (SELECT DISTINCT market, index_id, metric, freq, period_label FROM stored_panel_load)
    USING (market, index_id, metric, freq)
JOIN label_places USING (period_label)
LEFT JOIN stored_panel_load USING (market, index_id, metric, freq, ticker, period_label)
GROUP BY 1, 2, 3, 4, 5
