SELECT ticker, run_date, position, trade_date, close_px
FROM chart_record_readings
WHERE trade_date IS NOT NULL AND close_px IS NOT NULL
