WITH earnings AS (
    SELECT *, try_cast(period_label[:4] AS INT) AS y, period_label[5:] AS q
    FROM company_panel
    WHERE metric = 'EPS' AND (freq = 'Annual' AND regexp_full_match(period_label, '\d{4}')
        OR freq = 'Quarterly' AND regexp_full_match(period_label, '\d{4}Q[1-4]'))
)
SELECT market, ticker, freq, e.period_label, e.cell_value AS eps, p.cell_value AS prior_eps,
    (e.cell_value - p.cell_value) / nullif(abs(p.cell_value), 0) AS growth
FROM earnings e
LEFT JOIN (SELECT * REPLACE (y + 1 AS y) FROM earnings) p USING (market, ticker, freq, y, q)
