WITH dated AS (
    SELECT *, CASE
        WHEN freq = 'Annual' AND regexp_full_match(period_label, '\d{4}') THEN period_label::INT
        WHEN freq = 'Quarterly' AND regexp_full_match(period_label, '\d{4}Q[1-4]')
            THEN 4 * period_label[:4]::INT + period_label[6]::INT END AS n
    FROM stored_panel_load WHERE cell_value IS NOT NULL
)
SELECT market, index_id, metric, freq, ticker, period_label AS label_before,
    lead(period_label) OVER series AS label_after, lead(n) OVER series - n - 1 AS n_missing
FROM dated
WHERE n IS NOT NULL
WINDOW series AS (PARTITION BY market, index_id, metric, freq, ticker ORDER BY n)
QUALIFY n_missing > 0
