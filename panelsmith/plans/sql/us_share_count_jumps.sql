SELECT ticker, local_ts, lag(local_ts) OVER series AS previous_ts,
    lag(shares) OVER series AS previous_shares, shares, shares / previous_shares AS jump_factor
FROM us_share_history
WHERE shares > 0
WINDOW series AS (PARTITION BY ticker ORDER BY local_ts)
QUALIFY shares >= 1.5 * previous_shares OR previous_shares >= 1.5 * shares
