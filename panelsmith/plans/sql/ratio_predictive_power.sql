WITH recorded AS (
    SELECT c.market, index_id, metric, freq, k.ticker, period_label,
        arg_min_null(recorded_on, cell_id) AS recorded_on
    FROM stored_cells c
    JOIN stored_key_spellings k ON c.market = k.market AND c.ticker = k.typed_key
    LEFT JOIN cell_dates USING (cell_id)
    WHERE freq = 'Annual' AND regexp_full_match(period_label, '[0-9]{4}')
    GROUP BY ALL
), closes AS (
    SELECT 'US' AS market, ticker, local_ts, close_px FROM us_close_history
    UNION ALL
    SELECT 'KR', ticker, trade_date, arg_max(close_px, run_date) FROM kr_daily_closes GROUP BY ALL
), months AS (
    SELECT market, ticker, last_day(local_ts) AS month_end, max(local_ts)::DATE AS day,
        arg_max(close_px, local_ts) AS close_px
    FROM closes WHERE close_px > 0 GROUP BY ALL
), growths AS (
    SELECT a.market, a.ticker, a.month_end, b.close_px / a.close_px * (
        SELECT coalesce(product(split_ratio), 1) FROM share_splits s
        WHERE a.market = 'US' AND s.ticker = a.ticker
            AND effective_date > a.day AND effective_date <= b.day
    ) AS growth
    FROM months a
    JOIN months b ON a.market = b.market AND a.ticker = b.ticker
        AND b.month_end = last_day(a.month_end + 1)
), pairs AS (
    SELECT market, index_id, metric, month_end, ticker, growth,
        arg_max(cell_value, period_label) AS signal
    FROM stored_panel_load
    JOIN recorded USING (market, index_id, metric, freq, ticker, period_label)
    JOIN growths USING (market, ticker)
    WHERE cell_value IS NOT NULL AND recorded_on <= month_end
    GROUP BY ALL
), ranks AS (
    SELECT market, index_id, metric, month_end,
        (rank() OVER by_signal + count(*) OVER by_signal) / 2 AS x,
        (rank() OVER by_growth + count(*) OVER by_growth) / 2 AS y
    FROM pairs
    WINDOW by_signal AS (PARTITION BY market, index_id, metric, month_end ORDER BY signal),
        by_growth AS (PARTITION BY market, index_id, metric, month_end ORDER BY growth)
)
SELECT market, index_id, metric, month_end, count(*) AS n_companies,
    CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
        WHEN abs(corr(x, y)) < 1e-12 THEN 0 ELSE corr(x, y) END AS rank_correlation
FROM ranks
GROUP BY ALL
HAVING count(*) >= 3
