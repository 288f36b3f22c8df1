WITH stripped AS (
    SELECT *, regexp_replace(observed_at, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM share_counts
), clocks AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d|Z)')
            THEN try_strptime(t[:19], '%Y-%m-%d %H:%M:%S') END AS clock,
        if(t[20] = '-', -1, 1) * (60 * try_cast(t[21:22] AS INT) + try_cast(t[24:] AS INT)) AS ahead
    FROM stripped
)
SELECT DISTINCT count_id, ticker, observed_at, if(t[20] = 'Z', NULL, clock) AS local_ts,
    timezone('America/New_York', timezone('UTC', clock - to_minutes(coalesce(ahead, 0)))) AS zone_ts
FROM clocks
