SELECT ticker, effective_date, split_ratio
FROM corporate_actions
WHERE effective_date <= DATE '2026-03-31'
QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY action_id DESC) = 1
    AND isfinite(split_ratio) AND split_ratio > 0
