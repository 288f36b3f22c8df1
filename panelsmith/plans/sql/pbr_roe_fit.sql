WITH companies AS (
    SELECT market, period_label, ticker,
        r.cell_value / if(market = 'KR', 100, 1) AS roe, p.cell_value AS pbr
    FROM company_panel r JOIN company_panel p USING (market, freq, ticker, period_label)
    WHERE freq = 'Annual' AND regexp_full_match(period_label, '\d{4}')
        AND r.metric = 'ROE' AND p.metric = 'PBR' AND pbr > 0 AND roe BETWEEN -1 AND 1
), fits AS (
    SELECT market, period_label, count(*) AS n_companies,
        regr_slope(ln(pbr), roe) AS slope, regr_intercept(ln(pbr), roe) AS intercept
    FROM companies GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT roe) > 1
)
SELECT *, exp(intercept + slope * roe) AS fitted_pbr
FROM companies JOIN fits USING (market, period_label)
