WITH figures AS (
    SELECT * FROM us_statements_long
    WHERE item IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, freq, stmt, item, period_end, run_date ORDER BY line_id, cell_no
    ) = 1
)
SELECT ticker, freq, stmt, item, period_end, now.run_date,
    max(earlier.run_date) AS previous_run_date,
    arg_max(earlier.amount, earlier.run_date) AS previous_amount, now.amount
FROM figures now JOIN figures earlier USING (ticker, freq, stmt, item, period_end)
WHERE earlier.run_date < now.run_date
GROUP BY ticker, freq, stmt, item, period_end, now.run_date, now.amount
HAVING previous_amount <> now.amount
