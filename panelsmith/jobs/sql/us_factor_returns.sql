WITH halves AS (
    SELECT *, market_cap <= median(market_cap) OVER day AS is_small,
        pbr <= median(pbr) OVER day AS is_cheap
    FROM us_daily_returns
    WINDOW day AS (PARTITION BY trade_date)
)
SELECT trade_date, count(*) AS n_companies,
    sum(market_cap * daily_return) / sum(market_cap) AS market,
    avg(daily_return) FILTER (is_small) - avg(daily_return) FILTER (NOT is_small) AS size,
    avg(daily_return) FILTER (is_cheap) - avg(daily_return) FILTER (NOT is_cheap) AS value
FROM halves
GROUP BY trade_date
HAVING NOT bool_and(is_small) AND NOT bool_and(is_cheap)
