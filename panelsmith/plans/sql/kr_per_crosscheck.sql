SELECT ticker, run_date, col_no, freq, w.period_end, trade_date, close_px, reported_per,
    close_px / (w.eps * if(section LIKE '%Net Quarter%', 4, 1)) AS computed_per,
    computed_per / nullif(reported_per, 0) AS per_ratio
FROM kr_ratio_workings w JOIN kr_ratios USING (ticker, run_date, col_no)
WHERE reported_per IS NOT NULL AND w.eps <> 0 AND close_px IS NOT NULL
