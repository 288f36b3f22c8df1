-- The rows of each US member table that have a symbol, with the sector printed there.
WITH leftmost AS (
    SELECT * FROM page_table_cells
    WHERE kind = 'symbol' AND table_no = 0
    QUALIFY col_no = min(col_no) OVER (PARTITION BY owner, run_date, headers[1])
)
SELECT owner::BIGINT AS index_id, run_date, row_no,
    max(replace(upper(cell_text), '.', '-')) FILTER (headers[1] = 'Symbol') AS ticker,
    max(nullif(cell_text, '')) FILTER (headers[1] = 'Sector') AS sector
FROM leftmost
GROUP BY ALL
HAVING ticker <> ''
