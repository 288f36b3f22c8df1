WITH days AS (
    SELECT *, local_ts::DATE AS trade_date FROM us_close_history WHERE close_px IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ticker, local_ts::DATE ORDER BY local_ts DESC) = 1
), years AS (
    SELECT * FROM us_fundamentals
    QUALIFY run_date = max(run_date) OVER (PARTITION BY ticker) AND freq = 'Annual'
)
SELECT d.ticker, trade_date, close_px, shares, period_end,
    close_px * nullif(shares, 0) AS market_cap, market_cap / nullif(equity, 0) AS pbr,
    close_px / nullif(coalesce(reported_eps, net_income / nullif(shares, 0)), 0) AS per
FROM days d
ASOF LEFT JOIN us_share_history s ON d.ticker = s.ticker AND d.local_ts >= s.local_ts
ASOF LEFT JOIN years y ON d.ticker = y.ticker AND trade_date >= period_end
