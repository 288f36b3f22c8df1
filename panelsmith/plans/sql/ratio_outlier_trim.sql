WITH RECURSIVE passes AS (
    SELECT market, metric, freq, period_label, cell_value, 0 AS pass FROM company_panel
    UNION ALL
    SELECT market, metric, freq, period_label, cell_value, pass + 1
    FROM passes
    WHERE pass < 10
    WINDOW peers AS (PARTITION BY market, metric, freq, period_label)
    QUALIFY min(cell_value) OVER peers = max(cell_value) OVER peers
        OR abs(cell_value - avg(cell_value) OVER peers) <= 3 * stddev_pop(cell_value) OVER peers
), sizes AS (
    SELECT market, metric, freq, period_label, pass,
        count(*) AS n, min(cell_value) AS low, max(cell_value) AS high
    FROM passes GROUP BY ALL
)
SELECT market, metric, freq, period_label, max(n) AS n_values, min(n) AS n_kept,
    (count(DISTINCT n) - 1)::INT AS n_rounds, max(low) AS kept_min, min(high) AS kept_max
FROM sizes
GROUP BY ALL
