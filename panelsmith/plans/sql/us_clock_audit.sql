WITH times AS (
    SELECT DISTINCT bar_id, ticker, ts_utc, ts_utc + to_minutes(offset_min) AS stated,
        timezone('America/New_York', timezone('UTC', ts_utc)) AS actual
    FROM price_bars
)
SELECT ticker, count(*) AS n_bars, count(*) FILTER (stated <> actual) AS n_off,
    count(*) FILTER (
        stated::DATE + (stated > stated::DATE)::INT <> actual::DATE + (actual > actual::DATE)::INT
    ) AS n_other_day,
    min(ts_utc) FILTER (stated <> actual) AS first_off_utc,
    max(ts_utc) FILTER (stated <> actual) AS last_off_utc
FROM times
GROUP BY ticker
