-- For each period, the quarters with income in the 330 days up to its end.
SELECT p.ticker, p.run_date, p.freq, p.period_end, count(q.net_income) AS n_quarters,
    CASE WHEN n_quarters = 4 THEN sum(q.net_income) END AS ttm_income
FROM us_fundamentals p
LEFT JOIN us_fundamentals q
    ON p.ticker = q.ticker AND p.run_date = q.run_date AND q.freq = 'Quarterly'
        AND p.period_end - q.period_end BETWEEN 0 AND 330
GROUP BY 1, 2, 3, 4
