WITH outcomes AS (
    SELECT ticker, run_date, CASE
        WHEN is_short THEN 'short'
        WHEN trade_date IS NULL THEN 'bad date'
        WHEN close_px IS NULL THEN 'bad close'
        WHEN EXISTS (
            FROM valid_chart_records v
            WHERE (v.ticker, v.run_date, v.trade_date) = (r.ticker, r.run_date, r.trade_date)
                AND v.position > r.position
        ) THEN 'replaced'
        ELSE 'kept' END AS outcome
    FROM chart_record_readings r
)
SELECT ticker, run_date, count(outcome) AS n_records,
    count(*) FILTER (outcome = 'short') AS n_short,
    count(*) FILTER (outcome = 'bad date') AS n_bad_date,
    count(*) FILTER (outcome = 'bad close') AS n_bad_close,
    count(*) FILTER (outcome = 'replaced') AS n_replaced,
    count(*) FILTER (outcome = 'kept') AS n_kept
FROM (SELECT DISTINCT ticker, run_date FROM chart_pages WHERE http_status < 400)
LEFT JOIN outcomes USING (ticker, run_date)
GROUP BY ALL
