WITH printed AS (
    SELECT * FROM summary_headings JOIN summary_readings USING (ticker, run_date, col_no)
    WHERE figure = 'eps' AND number IS NOT NULL
), actuals AS (
    SELECT * FROM printed WHERE NOT is_estimate
    QUALIFY row_number() OVER (PARTITION BY ticker, freq, period_end ORDER BY run_date, col_no) = 1
)
SELECT ticker, freq, period_end, e.run_date AS estimate_run_date, e.number AS estimate_eps,
    a.run_date AS actual_run_date, a.number AS actual_eps,
    (a.number - e.number) / nullif(abs(e.number), 0) AS surprise
FROM actuals a JOIN printed e USING (ticker, freq, period_end)
WHERE e.is_estimate AND e.run_date < a.run_date
QUALIFY row_number()
    OVER (PARTITION BY ticker, freq, period_end ORDER BY e.run_date DESC, e.col_no) = 1
