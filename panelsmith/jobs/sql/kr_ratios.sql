SELECT ticker, run_date, col_no, freq, f.period_end, roe, pbr, w.per, w.roa, f.eps
FROM kr_reported_figures f JOIN kr_ratio_workings w USING (ticker, run_date, col_no)
