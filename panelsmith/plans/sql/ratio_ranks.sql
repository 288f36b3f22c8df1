SELECT *, count(*) OVER peers AS n_values,
    rank() OVER (peers ORDER BY cell_value) AS value_rank,
    percent_rank() OVER (peers ORDER BY cell_value) AS percentile,
    median(cell_value) OVER peers AS group_median
FROM stored_panel_load
WHERE cell_value IS NOT NULL
WINDOW peers AS (PARTITION BY market, index_id, metric, freq, period_label)
