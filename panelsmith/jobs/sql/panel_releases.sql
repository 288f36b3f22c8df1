-- Every index's stored panel as release 0, and its panel after each run. The runs are applied one
-- after the other, each to the values that the run before left.
WITH RECURSIVE members AS (
    SELECT *, dense_rank() OVER (PARTITION BY market, index_id ORDER BY run_date) AS step
    FROM run_members
), offered AS (
    SELECT * FROM members JOIN fresh_panel_cells USING (market, ticker, run_date)
), held AS (
    SELECT market, index_id, metric, freq, ticker, period_label, cell_value, 0::BIGINT AS step
    FROM stored_panel_load
    UNION ALL
    -- A row without a ticker keeps the steps going while no panel has a value.
    SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0
), panels AS (
    FROM held
    UNION ALL
    SELECT market, index_id, metric, freq, ticker, period_label,
        coalesce(old.cell_value, new.cell_value), step
    FROM (SELECT * REPLACE (step + 1 AS step) FROM panels) old
    FULL JOIN (FROM offered WHERE step = (SELECT max(step) + 1 FROM panels)) new
        USING (market, index_id, metric, freq, ticker, period_label, step)
    WHERE (market, index_id, ticker, step) IN (SELECT (market, index_id, ticker, step) FROM members)
        OR ticker IS NULL AND step < (SELECT max(step) FROM members)
), labels AS (
    SELECT market, index_id, metric, freq, period_label, min(step) AS first_step
    FROM (
        SELECT market, index_id, metric, freq, period_label, 0 AS step FROM stored_panel_load
        UNION ALL
        SELECT market, index_id, metric, freq, period_label, step FROM offered
        QUALIFY count(cell_value) OVER (PARTITION BY market, index_id, metric, freq, step) > 0
    )
    GROUP BY ALL
)
SELECT market, index_id, step::INT AS release_no, run_date, metric, freq, ticker, period_label,
    cell_value
FROM members
JOIN labels USING (market, index_id)
LEFT JOIN panels USING (market, index_id, metric, freq, ticker, period_label, step)
WHERE first_step <= step
UNION ALL
SELECT market, index_id, 0, NULL, metric, freq, ticker, period_label, cell_value
FROM stored_panel_load
