WITH pairs AS (
    SELECT ticker, trade_date, close_px,
        lag(v) OVER (PARTITION BY ticker ORDER BY trade_date) AS old
    FROM us_daily_valuation v WHERE close_px > 0
)
SELECT ticker, trade_date,
    close_px / old.close_px * (
        SELECT coalesce(product(split_ratio), 1) FROM share_splits s
        WHERE s.ticker = pairs.ticker
            AND effective_date > pairs.old.trade_date AND effective_date <= pairs.trade_date
    ) - 1 AS daily_return,
    old.market_cap, old.pbr
FROM pairs
WHERE trade_date - old.trade_date <= 4 AND old.market_cap > 0 AND old.pbr > 0
