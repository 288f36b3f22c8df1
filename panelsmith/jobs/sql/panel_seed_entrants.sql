SELECT market, index_id, metric, freq, ticker, period_label,
    coalesce(own.cell_value, other.cell_value) AS cell_value,
    CASE WHEN own.cell_value IS NOT NULL THEN 'stored'
        WHEN other.cell_value IS NOT NULL THEN 'other_index' ELSE 'missing' END AS origin
FROM reindexed_panels own
LEFT JOIN company_panel other USING (market, metric, freq, ticker, period_label)
