SELECT ticker, run_date, freq, period_end, roe, pbr, per, roa, eps FROM us_ratio_workings
