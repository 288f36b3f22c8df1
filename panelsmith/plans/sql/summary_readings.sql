WITH prefixes (figure, prefix) AS (VALUES
    ('roe', 'ROE'), ('pbr', 'PBR'), ('per', 'PER'), ('roa', 'ROA'), ('eps', 'EPS'),
    ('net_income', '당기순이익'), ('assets', '자산총계')
), picked AS (
    SELECT *, trim(regexp_replace(cell_text, '[,%]', '', 'g')) AS t
    FROM html_table_cells
    JOIN kr_summary_table_pick USING (ticker, run_date, table_no)
    JOIN prefixes ON starts_with(row_label, prefix)
    QUALIFY rank() OVER (PARTITION BY ticker, run_date, figure ORDER BY row_no) = 1
)
SELECT ticker, run_date, figure, row_label, col_no, cell_text,
    CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END AS number
FROM picked
WHERE col_no > 0
