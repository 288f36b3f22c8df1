SELECT market, ticker, run_date, index_id, freq, period_label,
    max(cell_value) FILTER (metric = 'ROE') AS roe,
    max(cell_value) FILTER (metric = 'PBR') AS pbr,
    max(cell_value) FILTER (metric = 'PER') AS per,
    max(cell_value) FILTER (metric = 'ROA') AS roa,
    max(cell_value) FILTER (metric = 'EPS') AS eps
FROM offered_cells
GROUP BY ALL
