SELECT market, metric, freq, ticker, period_label,
    first(cell_value ORDER BY n DESC, cell_value) AS cell_value,
    sum(n)::BIGINT AS n_indexes, count(*) AS n_versions
FROM (
    SELECT * EXCLUDE (index_id), count(*) AS n
    FROM stored_panel_load WHERE cell_value IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
