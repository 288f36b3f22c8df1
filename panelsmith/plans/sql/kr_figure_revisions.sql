WITH amounts AS (
    SELECT ticker, freq, figure, period_end, run_date, arg_min(number, col_no) AS amount
    FROM kr_reported_figures JOIN summary_readings USING (ticker, run_date, col_no)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, freq, figure, period_end, now.run_date, max(earlier.run_date) AS previous_run_date,
    arg_max(earlier.amount, earlier.run_date) AS previous_amount, now.amount
FROM amounts now JOIN amounts earlier USING (ticker, freq, figure, period_end)
WHERE earlier.run_date < now.run_date
GROUP BY ticker, freq, figure, period_end, now.run_date, now.amount
HAVING previous_amount <> now.amount
