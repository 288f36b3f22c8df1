-- Every failed US download with its reason.
SELECT ticker, run_date, 'request_error' AS reason, request_no, message
FROM vendor_errors
QUALIFY row_number() OVER (PARTITION BY ticker, run_date ORDER BY request_no, error_id) = 1
UNION
SELECT ticker, run_date, 'repeated_item', NULL, NULL
FROM statement_items_chosen ANTI JOIN vendor_errors USING (ticker, run_date)
WHERE repeated
