WITH matching AS (
    SELECT ticker, run_date, table_no FROM html_table_cells
    GROUP BY ALL
    HAVING max(len(headers)) >= 2
        AND bool_or(headers[1] LIKE '%Annual%') AND bool_or(headers[1] LIKE '%Net Quarter%')
        AND bool_or(row_label LIKE '%ROE%') AND bool_or(row_label LIKE '%EPS%')
)
SELECT ticker, run_date, min(table_no) AS table_no, count(table_no) AS n_matches
FROM (SELECT DISTINCT ticker, run_date FROM summary_pages WHERE http_status < 400)
LEFT JOIN matching USING (ticker, run_date)
GROUP BY ALL
