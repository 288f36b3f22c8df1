SELECT line_id, cell_no, ticker, run_date, freq, stmt, item, period_end, amount
FROM statement_readings
JOIN (SELECT DISTINCT * EXCLUDE (cells) FROM statement_lines) USING (line_id)
WHERE period_end IS NOT NULL
