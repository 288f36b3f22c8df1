SELECT index_id, metric, freq, ticker, period_label, cell_value
FROM merge_workings
WHERE market = 'KR'
