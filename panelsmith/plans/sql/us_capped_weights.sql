-- Caps the members above the limit and shares out the rest, again and again. At most twenty
-- members can be capped, so twenty steps are enough.
WITH RECURSIVE valued AS (
    SELECT index_id, run_date, u.ticker, close_px * shares AS market_cap,
        greatest(0.05, 1 / count(*) OVER (PARTITION BY index_id, run_date)) AS cap
    FROM us_universe u
    ASOF JOIN (FROM us_close_history WHERE close_px > 0) c
        ON u.ticker = c.ticker AND run_date::TIMESTAMP >= c.local_ts
    ASOF JOIN (FROM us_share_history WHERE shares > 0) s
        ON u.ticker = s.ticker AND run_date::TIMESTAMP >= s.local_ts
), steps AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY index_id, run_date) AS weight,
        0 AS step
    FROM valued
    UNION ALL
    SELECT index_id, run_date, ticker, market_cap, cap,
        if(weight >= cap, cap, market_cap * (1 - sum(if(weight >= cap, cap, 0)) OVER run)
            / sum(if(weight >= cap, 0, market_cap)) OVER run),
        step + 1
    FROM steps
    WHERE step < 20
    WINDOW run AS (PARTITION BY index_id, run_date)
)
SELECT index_id, run_date, ticker, market_cap, weight FROM steps WHERE step = 20
