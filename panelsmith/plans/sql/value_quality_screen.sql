WITH candidates AS (
    SELECT market, index_id, period_label, ticker, p.cell_value AS per, r.cell_value AS roe,
        rank() OVER (peers ORDER BY p.cell_value) AS per_rank,
        rank() OVER (peers ORDER BY r.cell_value DESC) AS roe_rank
    FROM stored_panel_load p
    JOIN stored_panel_load r USING (market, index_id, freq, ticker, period_label)
    WHERE freq = 'Annual' AND regexp_full_match(period_label, '\d{4}')
        AND p.metric = 'PER' AND p.cell_value > 0 AND r.metric = 'ROE' AND r.cell_value IS NOT NULL
    WINDOW peers AS (PARTITION BY market, index_id, period_label)
)
SELECT market, index_id, period_label,
    rank() OVER (
        PARTITION BY market, index_id, period_label ORDER BY per_rank + roe_rank, ticker
    )::INT AS pick_no,
    ticker, per, roe, per_rank, roe_rank
FROM candidates
QUALIFY pick_no <= 10
