WITH printed AS (
    SELECT * FROM us_member_rows
    QUALIFY rank() OVER (PARTITION BY index_id, run_date, ticker ORDER BY row_no) = 1
), sectors AS (
    SELECT ticker, run_date, sector FROM printed GROUP BY 1, 2, 3
    QUALIFY rank() OVER (PARTITION BY ticker, run_date ORDER BY count(sector) DESC, sector) = 1
)
SELECT run_date, coalesce(sector, 'Unknown') AS sector, metric, freq, period_label,
    count(*) AS n_companies, median(cell_value) AS median_value
FROM sectors JOIN fresh_panel_cells USING (ticker, run_date)
WHERE market = 'US' AND cell_value IS NOT NULL
GROUP BY ALL
