SELECT * FROM bars_in_exchange_time
WHERE local_ts >= TIMESTAMP '2016-03-31'
QUALIFY row_number() OVER (PARTITION BY ticker, local_ts ORDER BY bar_id DESC) = 1
