WITH bars AS (
    SELECT *, count(*) AS copies,
        local_ts < max(local_ts) OVER (PARTITION BY ticker ORDER BY bar_id) AS is_late
    FROM bars_in_exchange_time GROUP BY ticker, local_ts, bar_id, close_px
), pauses AS (
    SELECT ticker, d - lag(d) OVER (PARTITION BY ticker ORDER BY d) AS pause
    FROM (SELECT DISTINCT ticker, local_ts::DATE AS d FROM bars)
)
SELECT ticker, sum(copies)::BIGINT AS n_rows, count(*) AS n_bars,
    count(*) - count(DISTINCT local_ts) AS n_superseded, count(*) FILTER (is_late) AS n_late,
    count(*) - count(close_px) AS n_missing,
    min(local_ts)::DATE AS first_day, max(local_ts)::DATE AS last_day,
    (SELECT max(pause)::INT FROM pauses WHERE pauses.ticker = bars.ticker) AS longest_gap_days
FROM bars
GROUP BY ticker
