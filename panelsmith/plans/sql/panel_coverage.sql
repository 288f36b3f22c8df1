SELECT market, index_id, metric, freq, period_label, count(*) AS n_members,
    count(s.cell_value) AS n_filled, count(s.ticker) - count(s.cell_value) AS n_null,
    count(*) - count(s.ticker) AS n_absent, count(s.cell_value) / count(*) AS coverage
FROM reindexed_panels
LEFT JOIN stored_panel_load s USING (market, index_id, metric, freq, ticker, period_label)
GROUP BY ALL
