WITH rebalancings AS (
    SELECT DISTINCT index_id, run_date FROM us_capped_weights WHERE run_date <= DATE '2026-03-31'
), starts AS (
    SELECT index_id, min(run_date) AS start FROM rebalancings GROUP BY ALL
), days AS (
    SELECT d.index_id, level_date, run_date
    FROM (
        SELECT index_id,
            unnest(generate_series(start, DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS level_date
        FROM starts
    ) d
    ASOF JOIN rebalancings r ON d.index_id = r.index_id AND level_date > run_date
), closes AS (
    FROM us_close_history WHERE close_px > 0
), holdings AS (
    SELECT index_id, level_date, run_date, w.ticker, weight * b.close_px / a.close_px AS priced,
        coalesce(product(split_ratio), 1) AS shares
    FROM days
    JOIN us_capped_weights w USING (index_id, run_date)
    ASOF JOIN closes a ON w.ticker = a.ticker AND run_date::TIMESTAMP >= a.local_ts
    ASOF JOIN closes b ON w.ticker = b.ticker AND level_date::TIMESTAMP >= b.local_ts
    LEFT JOIN share_splits s ON w.ticker = s.ticker
        AND effective_date > a.local_ts::DATE AND effective_date <= b.local_ts::DATE
    GROUP BY ALL
), growths AS (
    SELECT index_id, level_date, run_date, sum(priced * shares) AS growth FROM holdings GROUP BY ALL
), terms AS (
    SELECT g.index_id, level_date AS last_day, growth AS whole_growth
    FROM growths g JOIN rebalancings r ON g.index_id = r.index_id AND level_date = r.run_date
)
SELECT g.index_id, level_date, run_date,
    100 * coalesce(product(whole_growth), 1) * any_value(growth) AS index_level
FROM growths g LEFT JOIN terms t ON g.index_id = t.index_id AND last_day <= run_date
GROUP BY ALL
UNION ALL
SELECT index_id, start, start, 100 FROM starts
