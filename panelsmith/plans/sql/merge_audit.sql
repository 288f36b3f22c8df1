WITH merged AS (
    SELECT *,
        (market, index_id, metric, freq, ticker) NOT IN (
            SELECT (market, index_id, metric, freq, ticker) FROM stored_panel_load
        ) AS new_ticker,
        (market, index_id, metric, freq, period_label) NOT IN (
            SELECT (market, index_id, metric, freq, period_label) FROM stored_panel_load
        ) AS new_label
    FROM merge_workings
), dropped AS (
    SELECT market, index_id, metric, freq, count(*) AS n FROM departed_history_archive GROUP BY ALL
)
SELECT market, index_id, metric, freq,
    count(DISTINCT ticker) AS n_tickers, count(DISTINCT period_label) AS n_labels,
    count(DISTINCT ticker) FILTER (new_ticker) AS n_new_tickers,
    count(DISTINCT period_label) FILTER (new_label) AS n_new_labels,
    count(stored_value) AS n_kept, count(cell_value) - count(stored_value) AS n_filled,
    count(*) - count(cell_value) AS n_empty, coalesce(max(n), 0) AS n_dropped
FROM merged LEFT JOIN dropped USING (market, index_id, metric, freq)
GROUP BY ALL
