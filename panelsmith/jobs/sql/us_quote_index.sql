WITH times AS (
    SELECT ticker, local_ts FROM us_close_history
    UNION
    SELECT ticker, local_ts FROM us_share_history
), days AS (
    SELECT DISTINCT ticker, local_ts::DATE + (local_ts > local_ts::DATE)::INT AS quote_date
    FROM times
)
SELECT d.ticker, quote_date,
    lead(quote_date) OVER (PARTITION BY d.ticker ORDER BY quote_date) AS next_date,
    c.local_ts AS close_ts, close_px, s.local_ts AS shares_ts, shares
FROM days d
ASOF LEFT JOIN us_close_history c ON d.ticker = c.ticker AND quote_date::TIMESTAMP >= c.local_ts
ASOF LEFT JOIN us_share_history s ON d.ticker = s.ticker AND quote_date::TIMESTAMP >= s.local_ts
