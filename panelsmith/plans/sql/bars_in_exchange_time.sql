-- Every row of the price feed with its local time, and an unusable close as null.
SELECT ticker, ts_utc + to_minutes(offset_min) AS local_ts, bar_id,
    CASE WHEN isfinite(close_px) THEN close_px END AS close_px
FROM price_bars
