SELECT ticker, local_ts, count_id, CASE WHEN isfinite(shares) THEN shares END AS shares
FROM share_counts JOIN share_count_times USING (count_id, ticker)
WHERE local_ts >= TIMESTAMP '2010-01-01'
QUALIFY row_number() OVER (PARTITION BY ticker, local_ts ORDER BY count_id DESC) = 1
