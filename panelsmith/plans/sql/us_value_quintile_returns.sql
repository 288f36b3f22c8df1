WITH junes AS (
    SELECT ticker, year(local_ts) AS y, arg_max(close_px, local_ts) AS price
    FROM us_close_history WHERE month(local_ts) = 6 AND close_px > 0 GROUP BY ALL
), held AS (
    SELECT period_label, cell_value AS pbr, sold.price / bought.price AS gross_return,
        row_number() OVER (PARTITION BY period_label ORDER BY cell_value, ticker) - 1 AS p,
        count(*) OVER (PARTITION BY period_label) AS n
    FROM company_panel JOIN junes bought USING (ticker) JOIN junes sold USING (ticker)
    WHERE (market, metric, freq) = ('US', 'PBR', 'Annual') AND cell_value > 0
        AND regexp_full_match(period_label, '\d{4}')
        AND bought.y = try_cast(period_label AS INT) + 1 AND sold.y = bought.y + 1
)
SELECT period_label, (1 + 5 * p // n)::INT AS quintile, count(*) AS n_companies,
    min(pbr) AS min_pbr, max(pbr) AS max_pbr, avg(gross_return) AS mean_gross_return
FROM held
GROUP BY ALL
