SELECT owner AS ticker, * EXCLUDE (kind, owner) FROM page_table_cells WHERE kind = 'summary'
