WITH labels AS (
    SELECT market, index_id, metric, freq, period_label FROM stored_panel_load
    UNION
    SELECT market, index_id, metric, freq, period_label FROM offered_cells
    QUALIFY count(cell_value) OVER (PARTITION BY market, index_id, metric, freq) > 0
)
SELECT labels.*,
    rank() OVER (PARTITION BY market, index_id, metric, freq ORDER BY place)::INT AS label_pos
FROM labels JOIN label_places USING (period_label)
