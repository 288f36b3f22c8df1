SELECT market, ticker, run_date, metric, freq,
    year(period_end) || if(freq = 'Annual', '', 'Q' || quarter(period_end)) AS period_label,
    any_value(ratio ORDER BY record_no) AS cell_value
FROM (
    SELECT *, unnest(['ROE', 'PBR', 'PER', 'ROA', 'EPS']) AS metric,
        unnest([roe, pbr, per, roa, eps]) AS ratio
    FROM ratio_records
)
GROUP BY ALL
