SELECT ticker, run_date, trade_date, close_px
FROM valid_chart_records
QUALIFY row_number() OVER (PARTITION BY ticker, run_date, trade_date ORDER BY position DESC) = 1
