WITH names (stmt, item, measure, preference) AS (VALUES
    ('income', 'Net Income', 'net_income', 1),
    ('income', 'Diluted EPS', 'reported_eps', 1),
    ('income', 'Basic EPS', 'reported_eps', 2),
    ('balance', 'Total Assets', 'assets', 1),
    ('balance', 'Stockholders Equity', 'equity', 1),
    ('balance', 'Total Stockholder Equity', 'equity', 2),
    ('balance', 'Common Stock Equity', 'equity', 3)
), chosen AS (
    SELECT * FROM us_statements_long JOIN names USING (stmt, item)
    QUALIFY rank() OVER (PARTITION BY ticker, run_date, freq, measure ORDER BY preference) = 1
)
SELECT ticker, run_date, freq, period_end, measure, item,
    max(amount) AS amount, count(*) > 1 AS repeated
FROM chosen
GROUP BY ALL
