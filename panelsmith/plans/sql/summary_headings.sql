WITH headings AS (
    SELECT DISTINCT ticker, run_date, col_no, headers[1] AS section, headers[2] AS period,
        trim(replace(headers[2], '(E)', '')) AS p
    FROM html_table_cells JOIN kr_summary_table_pick USING (ticker, run_date, table_no)
    WHERE col_no > 0
)
SELECT ticker, run_date, col_no, section, period, period LIKE '%(E)%' AS is_estimate,
    CASE WHEN section LIKE '%Annual%' THEN 'Annual'
        WHEN section LIKE '%Net Quarter%' THEN 'Quarterly' END AS freq,
    CASE WHEN regexp_full_match(p, '\d{4}[/.]\d\d?') AND p[:4] <> '0000'
        THEN last_day(try_cast(p[:4] || '-' || p[6:] || '-01' AS DATE)) END AS period_end
FROM headings
